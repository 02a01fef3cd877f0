select row_number() over (order by year, month, risk_level nulls last) as report_row,
       * replace (nullif(risk_level, '') as risk_level)
from $monthly_risk_trends
