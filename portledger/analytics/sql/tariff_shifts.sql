with main as (
    select importer_key, hs_heading, year, quarter, commodity_key, duty_rate,
           sum(declared_value)::decimal(25, 2) as total_value
    from $stg_declarations join dim_date using (date_key) join dim_commodity using (commodity_key)
    where declaration_type = 'IMPORT' and duty_rate is not null
    group by 1, 2, 3, 4, 5, 6
    qualify 1 = row_number() over (
        partition by importer_key, hs_heading, year, quarter order by total_value desc, commodity_key
    )
)
select later.importer_key, later.hs_heading, later.year, later.quarter,
       earlier.commodity_key as previous_commodity_key, earlier.duty_rate as previous_duty_rate,
       later.commodity_key, later.duty_rate, later.total_value,
       (later.total_value * (earlier.duty_rate - later.duty_rate) * 0.01)::decimal(25, 2) as duty_at_stake
from main as later asof join main as earlier
    on later.importer_key = earlier.importer_key and later.hs_heading = earlier.hs_heading
    and 4 * later.year + later.quarter > 4 * earlier.year + earlier.quarter
where later.duty_rate < earlier.duty_rate
