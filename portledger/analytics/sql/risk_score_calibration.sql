with bands as (
    select year, least(floor(risk_score)::int // 10 * 10, 90) as score_from,
           count(*) as declarations,
           count(*) filter (is_flagged) as flagged_count,
           count(*) filter (inspection_result <> '') as inspected_count,
           count(*) filter (inspection_result not in ('', 'CLEARED')) as finding_count
    from $stg_declarations join dim_date using (date_key)
    group by all
)
select *,
       (100 * finding_count / nullif(inspected_count, 0))::decimal(38, 9)::decimal(5, 2) as hit_pct,
       finding_count * sum(inspected_count) over whole / nullif(inspected_count * sum(finding_count) over whole, 0)
           as lift,
       sum(finding_count) over (whole order by score_from desc) / nullif(sum(finding_count) over whole, 0)
           as findings_captured
from bands
window whole as (partition by year)
