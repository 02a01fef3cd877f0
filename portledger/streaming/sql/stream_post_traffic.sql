with placed as (
    select *, time_bucket(interval 6 hours, received_at) - to_hours(unnest([0, 6, 12, 18])) as window_start
    from (select distinct * from declaration_feed) semi join dim_customs_post using (customs_post_key)
)
select customs_post_key, window_start, window_start + interval 24 hours as window_end,
       count(*) as messages,
       count(*) filter (is_flagged) as flagged_count,
       sum(if(declared_value > 0, declared_value, 0))::decimal(25, 2) as total_value
from placed
group by all
