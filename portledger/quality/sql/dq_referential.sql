with counted(entity, violations) as (
    select 'date', count(*) from fact_declarations anti join dim_date using (date_key)
    union all select 'importer', count(*) from fact_declarations anti join dim_importer using (importer_key)
    union all select 'exporter', count(*) from fact_declarations anti join dim_exporter using (exporter_key)
    union all select 'commodity', count(*) from fact_declarations anti join dim_commodity using (commodity_key)
    union all select 'route', count(*) from fact_declarations anti join dim_route using (route_key)
    union all
    select 'customs_post', count(*) from fact_declarations anti join dim_customs_post using (customs_post_key)
)
select 'referential' as category, format('fact_declarations.{0}_key -> dim_{0}.{0}_key', entity) as name,
       violations = 0 as passed, if(passed, 'OK', violations || ' orphan(s)') as detail, violations
from counted
