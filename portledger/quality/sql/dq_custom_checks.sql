with counted (category, name, unit, violations) as (
    select 'completeness', 'dim_importer.tax_id', 'NULL(s)', count(*) from dim_importer where tax_id is null
    union all
    select 'uniqueness', 'dim_importer.tax_id', 'duplicate group(s)', count(*)
    from (select tax_id from dim_importer group by tax_id having count(*) > 1)
    union all
    select 'referential', 'dim_commodity_enriched.last_seen_date_key -> dim_date.date_key', 'orphan(s)', count(*)
    from $dim_commodity_enriched anti join dim_date on last_seen_date_key = date_key
    union all
    select 'referential', 'dim_route.origin_country_name -> dim_exporter.country_name', 'orphan(s)', count(*)
    from dim_route anti join dim_exporter on origin_country_name = country_name
    union all
    select 'referential', 'dim_importer.country_code -> dim_route.dest_country_code', 'orphan(s)', count(*)
    from dim_importer anti join dim_route on country_code = dest_country_code
    union all
    select 'referential', 'dim_importer.importer_key -> fact_declarations.importer_key', 'orphan(s)', count(*)
    from dim_importer anti join fact_declarations using (importer_key)
)
select category, name, violations = 0 as passed, if(passed, 'OK', violations || ' ' || unit) as detail, violations
from counted
