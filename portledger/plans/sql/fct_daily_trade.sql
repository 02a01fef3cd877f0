select date_key, full_date, year, quarter, month, month_name, day_of_week, day_name, is_weekend,
       count(*) as total_declarations,
       count(distinct importer_key) as distinct_importers,
       count(distinct exporter_key) as distinct_exporters,
       count(distinct commodity_key) as distinct_commodities,
       sum(declared_value)::decimal(25, 2) as total_declared_value,
       sum(statistical_value)::decimal(25, 2) as total_statistical_value,
       sum(weight_kg)::decimal(22, 3) as total_weight_kg,
       sum(duty_amount)::decimal(22, 2) as total_duty_amount,
       sum(tax_amount)::decimal(22, 2) as total_tax_amount,
       total_declared_value / total_declarations as avg_declared_value,
       sum(risk_score) / total_declarations as avg_risk_score,
       max(risk_score) as max_risk_score,
       count(*) filter (is_flagged) as flagged_count,
       count(*) filter (risk_level = 'HIGH') as high_risk_count,
       count(*) filter (risk_level = 'CRITICAL') as critical_risk_count,
       (100 * flagged_count / total_declarations)::decimal(38, 9)::decimal(5, 2) as flagged_pct
from $stg_declarations join dim_date using (date_key)
group by 1, 2, 3, 4, 5, 6, 7, 8, 9
