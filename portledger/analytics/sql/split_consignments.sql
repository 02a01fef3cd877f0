with small as (
    select *, (importer_key, exporter_key, commodity_key, currency_code) as trade
    from $stg_declarations join dim_date using (date_key)
    where declaration_type = 'IMPORT' and declared_value > 0 and declared_value < 10000
      and importer_key || exporter_key || commodity_key || currency_code is not null
), first_days as (
    select distinct trade, full_date as first_date
    from small
    qualify count(*) over (
        partition by trade order by full_date range between interval 7 day preceding and interval 1 day preceding
    ) = 0
)
select importer_key, exporter_key, commodity_key, currency_code, first_date,
       max(full_date) as last_date,
       count(*) as declarations,
       sum(declared_value)::decimal(25, 2) as total_value,
       count(*) filter (inspection_result <> '') as inspected_count
from small asof join first_days on small.trade = first_days.trade and full_date >= first_date
group by all
having total_value >= 10000
