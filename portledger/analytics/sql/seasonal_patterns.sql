with months as (
    select year, month, trim(month_name) as month_name, count(*) as n, sum(declared_value) as value,
           sum(weight_kg) as weight, sum(duty_amount) as duty, avg(risk_score) as score,
           count(*) filter (is_flagged) as flags, count(distinct importer_key) as importers
    from fact_declarations join dim_date using (date_key)
    group by all
), typical as (
    select month, month_name, count(*) as years_observed,
           round(avg(n))::bigint as avg_declarations,
           (sum(value) / count(value))::decimal(38, 5)::decimal(25, 2) as avg_value,
           (sum(weight) / count(weight))::decimal(38, 5)::decimal(22, 2) as avg_weight_kg,
           (sum(duty) / count(duty))::decimal(38, 5)::decimal(22, 2) as avg_duty,
           avg(score)::decimal(38, 9)::decimal(5, 2) as avg_risk_score,
           round(avg(flags))::bigint as avg_flagged,
           round(avg(importers))::bigint as avg_importers
    from months
    group by all
)
select * exclude (month, years_observed),
       (100 * avg_declarations / avg(avg_declarations) over ())::decimal(38, 9)::decimal(25, 1) as volume_index,
       (100 * avg_value / nullif(avg(avg_value) over (), 0))::decimal(38, 9)::decimal(25, 1) as value_index,
       years_observed,
       if(volume_index < 80, 'LOW', if(volume_index < 120, 'NORMAL', 'PEAK')) as season_category
from typical
order by month
