select importer_key, importer_id, importer_name, country_code as importer_country,
       count(*) as total_declarations,
       sum(declared_value)::decimal(25, 2) as total_declared_value,
       (100 * sum(risk_score))::bigint / (100 * count(risk_score)) as avg_risk_score,
       max(risk_score) as max_risk_score,
       count(*) filter (is_flagged) as flagged_count,
       (100 * flagged_count / total_declarations)::decimal(38, 9)::decimal(5, 2) as flagged_pct,
       count(distinct commodity_key) as distinct_commodities,
       count(distinct route_key) as distinct_routes
from fact_declarations join dim_importer using (importer_key)
group by 1, 2, 3, 4
