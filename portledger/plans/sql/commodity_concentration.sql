select commodity_key, hs_code, hs_chapter, description as commodity_description,
       count(*) as total_declarations,
       count(distinct importer_key) as distinct_importers,
       count(distinct exporter_key) as distinct_exporters,
       sum(declared_value)::decimal(25, 2) as total_declared_value,
       sum(weight_kg)::decimal(22, 3) as total_weight_kg,
       avg(declared_value / weight_kg) filter (weight_kg <> 0) as avg_unit_value,
       avg(risk_score) as avg_risk_score,
       count(*) filter (is_flagged) as flagged_count
from fact_declarations join dim_commodity using (commodity_key)
group by all
