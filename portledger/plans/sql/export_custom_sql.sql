select nullif(country_code, '') as country_code, nullif(importer_type, '') as importer_type,
       count(distinct importer_key) as importers,
       count(*) as total_declarations,
       sum(declared_value)::decimal(25, 2) as total_declared_value,
       count(*) filter (is_flagged) as flagged_count
from fact_declarations join dim_importer using (importer_key)
group by dim_importer.country_code, dim_importer.importer_type
