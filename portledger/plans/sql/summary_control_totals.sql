with stored(summary, declarations, value) as (
    select 'daily_trade_summary', total_declarations, total_declared_value from $daily_trade_summary
    union all select 'monthly_risk_trends', declaration_count, total_value from $monthly_risk_trends
    union all select 'importer_risk_profile', total_declarations, total_declared_value from $importer_risk_profile
    union all select 'commodity_concentration', total_declarations, total_declared_value from $commodity_concentration
    union all select 'route_analysis', total_declarations, total_declared_value from $route_analysis
), summaries(summary) as (
    values ('daily_trade_summary'), ('monthly_risk_trends'), ('importer_risk_profile'),
           ('commodity_concentration'), ('route_analysis')
)
select summary,
       count(stored.summary) as row_count,
       ifnull(sum(declarations), 0)::bigint as declarations,
       ifnull(sum(value), 0)::decimal(25, 2) as total_value
from summaries left join stored using (summary)
group by all
