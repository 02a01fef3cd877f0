with grid as (select date_key, full_date, unnest(['LOW', 'MEDIUM', 'HIGH', 'CRITICAL']) as risk_level from dim_date)
select full_date, risk_level,
       count(declaration_id) as declarations,
       ifnull(sum(declared_value), 0)::decimal(25, 2) as total_value,
       count(*) filter (is_flagged) as flagged_count,
       avg(risk_score) as avg_risk_score,
       declarations / nullif(sum(declarations) over (partition by full_date), 0) as day_share,
       (sum(declarations) over (partition by risk_level order by full_date range interval 6 days preceding))::bigint
           as declarations_7d
from grid left join $stg_declarations using (date_key, risk_level)
group by 1, 2
