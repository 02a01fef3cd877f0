select year, month, month_name, risk_level,
       count(*) as declaration_count,
       sum(declared_value)::decimal(25, 2) as total_value,
       avg(risk_score) as avg_risk_score,
       max(risk_score) as max_risk_score,
       count(*) filter (is_flagged) as flagged_count
from fact_declarations join dim_date using (date_key)
group by all
