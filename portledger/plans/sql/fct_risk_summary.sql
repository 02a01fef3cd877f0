select year, quarter, month, month_name, importer_key, importer_id, importer_name,
       country_code as importer_country,
       count(*) as total_declarations,
       sum(declared_value)::decimal(25, 2) as total_declared_value,
       sum(duty_amount)::decimal(22, 2) as total_duty_amount,
       total_declared_value / total_declarations as avg_declared_value,
       sum(risk_score) / total_declarations as avg_risk_score,
       max(risk_score) as max_risk_score,
       min(risk_score) as min_risk_score,
       median(risk_score::double) as median_risk_score,
       stddev_samp(risk_score) as stddev_risk_score,
       count(*) filter (risk_level = 'LOW') as low_risk_count,
       count(*) filter (risk_level = 'MEDIUM') as medium_risk_count,
       count(*) filter (risk_level = 'HIGH') as high_risk_count,
       count(*) filter (risk_level = 'CRITICAL') as critical_risk_count,
       count(*) filter (is_flagged) as flagged_count,
       (100 * flagged_count / total_declarations)::decimal(38, 9)::decimal(5, 2) as flagged_pct,
       count(distinct commodity_key) as distinct_commodities,
       count(distinct route_key) as distinct_routes,
       count(distinct exporter_key) as distinct_exporters
from $stg_declarations join dim_date using (date_key) join dim_importer using (importer_key)
group by 1, 2, 3, 4, 5, 6, 7, 8
