select importer_id, importer_name, country_name as importer_country,
       count(*) as total_declarations,
       sum(declared_value)::decimal(25, 2) as total_declared_value,
       avg(risk_score)::decimal(38, 9)::decimal(5, 2) as avg_risk_score,
       max(risk_score) as max_risk_score,
       count(*) filter (is_flagged) as flagged_count,
       (100 * flagged_count / total_declarations)::decimal(38, 9)::decimal(4, 1) as flagged_pct,
       count(distinct commodity_key) as distinct_commodities,
       count(distinct route_key) as distinct_routes,
       listagg(distinct risk_level, ', ' order by risk_level) as risk_levels_seen
from fact_declarations join dim_importer using (importer_key)
where date_key >= 20250831
group by 1, 2, 3
having total_declarations >= 5
order by 6 desc nulls first, 5 desc nulls first, 1 nulls last, 2 nulls last, 3 nulls last
limit 25
