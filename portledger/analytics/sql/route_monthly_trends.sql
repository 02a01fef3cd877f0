with months as (
    select route_key, year, month, origin_country_code, dest_country_code, transport_mode,
           count(*) as declarations,
           sum(declared_value)::decimal(25, 2) as total_value,
           sum(weight_kg)::decimal(22, 3) as total_weight_kg
    from $stg_declarations join dim_route using (route_key) join dim_date using (date_key)
    group by all
)
select *, (100 * (total_value - prior_year_value) / nullif(prior_year_value, 0))::decimal(38, 8)::decimal(25, 1)
              as value_change_pct
from months
left join (select route_key, year + 1 as year, month, total_value as prior_year_value from months)
    using (route_key, year, month)
