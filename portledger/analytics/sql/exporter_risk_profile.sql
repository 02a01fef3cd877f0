select exporter_key, exporter_id, exporter_name, country_code,
       count(declaration_id) as total_declarations,
       ifnull(sum(declared_value), 0)::decimal(25, 2) as total_declared_value,
       count(distinct importer_key) as distinct_importers,
       avg(risk_score) as avg_risk_score,
       count(*) filter (is_flagged) as flagged_count,
       count(*) filter (inspection_result <> '') as inspected_count,
       count(*) filter (inspection_result not in ('', 'CLEARED')) as finding_count,
       min(full_date) as first_date,
       max(full_date) as last_date
from dim_exporter left join $stg_declarations using (exporter_key) left join dim_date using (date_key)
group by all
