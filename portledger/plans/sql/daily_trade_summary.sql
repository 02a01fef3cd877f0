select full_date, year, month, day_of_week, day_name,
       count(*) as total_declarations,
       sum(declared_value)::decimal(25, 2) as total_declared_value,
       sum(weight_kg)::decimal(22, 3) as total_weight_kg,
       sum(duty_amount)::decimal(22, 2) as total_duty_amount,
       sum(tax_amount)::decimal(22, 2) as total_tax_amount,
       avg(declared_value) as avg_declared_value,
       avg(risk_score) as avg_risk_score,
       count(*) filter (is_flagged) as flagged_count,
       (100 * flagged_count / total_declarations)::decimal(38, 9)::decimal(5, 2) as flagged_pct
from fact_declarations join dim_date using (date_key)
group by 1, 2, 3, 4, 5
