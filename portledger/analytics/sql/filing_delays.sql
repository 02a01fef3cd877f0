with delays as (
    select customs_post_key, year, month, (created_at::date - full_date)::int as delay
    from fact_declarations join dim_date using (date_key) semi join dim_customs_post using (customs_post_key)
)
select customs_post_key, year, month,
       count(*) as declarations,
       count(*) filter (delay > 7) as late_count,
       quantile_cont(delay, 0.5) as median_delay_days,
       quantile_cont(delay, 0.95) as p95_delay_days,
       max(delay) as max_delay_days
from delays
group by all
