with quarters as (
    select year, quarter, hs_chapter, currency_code, commodity_key,
           sum(weight_kg)::double as kilograms,
           sum(declared_value)::double / kilograms as price
    from $stg_declarations join dim_date using (date_key) join dim_commodity using (commodity_key)
    where declared_value > 0 and weight_kg > 0
    group by 1, 2, 3, 4, 5
)
select later.year, quarter, hs_chapter, currency_code,
       count(*) as commodities,
       100 * sum(later.price * later.kilograms) / sum(earlier.price * earlier.kilograms) as value_index,
       100 * sum(later.price * earlier.kilograms) / sum(earlier.price * earlier.kilograms) as laspeyres_index,
       100 * sum(later.price * later.kilograms) / sum(earlier.price * later.kilograms) as paasche_index,
       sqrt(laspeyres_index * paasche_index) as price_index,
       100 * value_index / price_index as volume_index
from quarters as later join quarters as earlier using (quarter, hs_chapter, currency_code, commodity_key)
where later.year = earlier.year + 1
group by 1, 2, 3, 4
