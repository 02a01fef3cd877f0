with staged as $stg_declarations, commodities as $dim_commodity_enriched,
keys(model, column_name, repeated_value) as (
    select 'stg_declarations', 'declaration_id', declaration_id::text from staged
    union all select 'stg_declarations', 'declaration_no', declaration_no from staged
    union all select 'fct_daily_trade', 'date_key', date_key::text from $fct_daily_trade
    union all select 'dim_commodity_enriched', 'commodity_key', commodity_key::text from commodities
    union all select 'dim_commodity_enriched', 'hs_code', hs_code from commodities
)
select *, count(*) as n_records from keys where repeated_value is not null group by all having n_records > 1
