with months as (
    select year, month, trim(month_name) as month_name, hs_chapter, chapter_desc,
           count(*) as declarations,
           sum(declared_value)::decimal(25, 2) as total_value,
           (avg(declared_value / weight_kg) filter (weight_kg <> 0))::decimal(38, 9)::decimal(25, 2)
               as avg_unit_value,
           avg(risk_score)::decimal(38, 9)::decimal(5, 2) as avg_risk_score,
           count(*) filter (is_flagged) as flagged_count,
           count(distinct importer_key) as distinct_importers
    from fact_declarations join dim_date using (date_key) join dim_commodity using (commodity_key)
    group by all
), paired as (
    select *, lag(months) over (partition by hs_chapter order by year, month, chapter_desc nulls last) as prior
    from months
)
select * exclude (month, prior),
       (100 * total_value / nullif(prior.total_value, 0) - 100)::decimal(38, 9)::decimal(25, 1) as value_change_pct,
       (100 * declarations / prior.declarations - 100)::decimal(38, 9)::decimal(25, 1) as volume_change_pct,
       avg_risk_score - ifnull(prior.avg_risk_score, avg_risk_score) as risk_score_delta,
       case when value_change_pct > 50 then 'SURGE'
            when value_change_pct > 10 then 'GROWING'
            when value_change_pct < -50 then 'DECLINING_FAST'
            when value_change_pct < -10 then 'DECLINING'
            else 'STABLE'
       end as trend_status
from paired
order by year desc, month desc, total_value desc nulls first, hs_chapter, chapter_desc nulls first
