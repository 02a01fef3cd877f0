with dated as (
    select *, count(*) over (partition by customs_post_key, date_key) as day_volume
    from $stg_declarations join dim_customs_post using (customs_post_key) join dim_date using (date_key)
)
select customs_post_key, post_code, year, month,
       count(*) as declarations,
       count(*) filter (is_weekend or is_holiday) as off_day_declarations,
       first(full_date order by day_volume desc, full_date) as peak_date,
       max(day_volume) as peak_declarations,
       count(*) filter (is_flagged) as flagged_count,
       count(*) filter (inspection_result <> '') as inspected_count,
       count(*) filter (inspection_result not in ('', 'CLEARED')) as finding_count,
       (100 * finding_count / nullif(inspected_count, 0))::decimal(38, 9)::decimal(5, 2) as hit_pct
from dated
group by 1, 2, 3, 4
