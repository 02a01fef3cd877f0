with holdings as (
    select commodity_key, hs_code, importer_key,
           sum(declared_value) as value,
           value / sum(value) over (partition by commodity_key) as share,
           row_number() over (partition by commodity_key order by value desc, importer_key) as place
    from fact_declarations join dim_commodity using (commodity_key) semi join dim_importer using (importer_key)
    where declared_value > 0
    group by 1, 2, 3
)
select commodity_key, hs_code,
       sum(value)::decimal(25, 2) as total_value,
       count(*) as importers,
       arg_min(importer_key, place) as top_importer_key,
       max(share) as top_share,
       sum(share) filter (place <= 3) as top3_share,
       sum(share * share) as concentration_index
from holdings
group by all
