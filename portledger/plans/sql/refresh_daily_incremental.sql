with arrived as $new_declarations,
enlarged as (from fact_declarations union all by name from arrived),
fresh as (with fact_declarations as (from enlarged) from $daily_trade_summary)
select *, full_date in (select full_date from arrived join dim_date using (date_key)) as was_refreshed
from fresh
