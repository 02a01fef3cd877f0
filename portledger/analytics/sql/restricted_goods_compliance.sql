with controlled as (
    select *, not is_flagged and ifnull(inspection_result, '') = '' as is_unchecked
    from $stg_declarations join dim_commodity using (commodity_key)
    where is_restricted or is_prohibited
)
select importer_key, importer_id, if(is_prohibited, 'PROHIBITED', 'RESTRICTED') as control_class,
       count(*) as declarations,
       sum(declared_value)::decimal(25, 2) as total_value,
       count(distinct commodity_key) as distinct_commodities,
       count(*) filter (inspection_result not in ('', 'CLEARED')) as finding_count,
       count(*) filter (is_unchecked) as unchecked_count,
       sum(if(is_unchecked, declared_value, 0))::decimal(25, 2) as unchecked_value
from controlled join dim_importer using (importer_key)
group by all
