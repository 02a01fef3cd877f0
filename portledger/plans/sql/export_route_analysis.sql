select row_number() over (order by total_declared_value desc nulls first, route_key) as report_row, *
from $route_analysis
