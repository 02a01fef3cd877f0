with latest as (
    from declaration_feed
    where declaration_no is not null
    qualify row_number() over (partition by declaration_no order by received_at desc, feed_id desc) = 1
)
select full_date,
       count(*) as total_declarations,
       sum(if(declared_value > 0, declared_value, 0))::decimal(25, 2) as total_declared_value,
       sum(if(duty_amount > 0, duty_amount, 0))::decimal(22, 2) as total_duty_amount,
       avg(if(risk_score > 0, least(risk_score, 100), 0)) as avg_risk_score,
       count(*) filter (is_flagged) as flagged_count
from latest join dim_date using (date_key)
group by all
