with days as (
    select customs_post_key, full_date, day_of_week, is_holiday, count(declaration_id) as declarations
    from dim_customs_post cross join dim_date left join fact_declarations using (customs_post_key, date_key)
    group by 1, 2, 3, 4
    qualify full_date between min(full_date) filter (declarations > 0) over (partition by customs_post_key)
                          and max(full_date) filter (declarations > 0) over ()
)
select customs_post_key, full_date, declarations,
       avg(declarations) over eight_weeks as expected,
       sqrt(4 * declarations + 1.5) - sqrt(4 * expected + 1.5) as deviation,
       if(abs(deviation) <= 3, 'OK', if(deviation > 0, 'HIGH', 'LOW')) as verdict
from days
where not is_holiday
window eight_weeks as (
    partition by customs_post_key, day_of_week order by full_date rows between 8 preceding and 1 preceding
)
qualify count(*) over eight_weeks = 8
