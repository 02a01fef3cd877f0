with published(model, declarations, value) as (
    select 'stg_declarations', 1, declared_value from $stg_declarations
    union all select 'fct_daily_trade', total_declarations, total_declared_value from $fct_daily_trade
    union all select 'fct_risk_summary', total_declarations, total_declared_value from $fct_risk_summary
    union all select 'dim_commodity_enriched', total_declarations, total_declared_value from $dim_commodity_enriched
), models(model, layer, kind) as (
    values ('stg_declarations', 'staging', 'view'), ('fct_daily_trade', 'marts', 'table'),
           ('fct_risk_summary', 'marts', 'table'), ('dim_commodity_enriched', 'marts', 'table')
)
select model, layer, kind,
       count(published.model) as row_count,
       ifnull(sum(declarations), 0)::bigint as declarations,
       ifnull(sum(value), 0)::decimal(25, 2) as total_value
from models left join published using (model)
group by all
