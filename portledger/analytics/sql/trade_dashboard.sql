select (date_key // 100)::int as month_key, importer_key, commodity_key,
       count(*) as declarations,
       sum(declared_value)::decimal(25, 2) as total_declared_value,
       sum(weight_kg)::decimal(22, 3) as total_weight_kg,
       sum(duty_amount)::decimal(22, 2) as total_duty_amount,
       avg(risk_score) as avg_risk_score,
       count(*) filter (is_flagged) as flagged_count
from $stg_declarations
semi join dim_date using (date_key)
semi join dim_importer using (importer_key)
semi join dim_commodity using (commodity_key)
group by cube (month_key, importer_key, commodity_key)
having declarations > 0
