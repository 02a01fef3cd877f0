with uses as (
    select 'dim_' || replace(key_name, '_key', '') as table_name, ifnull(given_key, -1) as member_key,
           declared_value, created_at
    from fact_declarations
    unpivot include nulls (
        given_key for key_name in (importer_key, exporter_key, commodity_key, route_key, customs_post_key)
    )
),
members (table_name, member_key) as (
    select 'dim_importer', importer_key from dim_importer
    union all select 'dim_exporter', exporter_key from dim_exporter
    union all select 'dim_commodity', commodity_key from dim_commodity
    union all select 'dim_route', route_key from dim_route
    union all select 'dim_customs_post', customs_post_key from dim_customs_post
)
select table_name, member_key, count(*) as declarations, sum(declared_value)::decimal(25, 2) as total_value,
       min(created_at) as first_seen_at
from uses
anti join members using (table_name, member_key)
group by all
