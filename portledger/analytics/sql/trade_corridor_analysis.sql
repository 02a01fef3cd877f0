with corridors as (
    select origin_country_code as origin, origin_country_name, dest_country_code as dest, dest_country_name,
           transport_mode,
           count(*) as total_declarations,
           count(distinct importer_key) as distinct_importers,
           sum(declared_value)::decimal(25, 2) as total_declared_value,
           sum(weight_kg)::decimal(22, 3) as total_weight_kg,
           sum(duty_amount)::decimal(22, 2) as total_duty_collected,
           avg(risk_score)::decimal(38, 9)::decimal(5, 2) as avg_risk_score,
           count(*) filter (is_flagged) as flagged_count,
           (100 * flagged_count / total_declarations)::decimal(38, 9)::decimal(4, 1) as flagged_pct,
           (rank() over (order by total_declared_value desc nulls first))::int as value_rank,
           (rank() over (order by avg_risk_score desc nulls first))::int as risk_rank
    from fact_declarations join dim_route using (route_key) join dim_date using (date_key)
    where year = 2026
    group by 1, 2, 3, 4, 5
)
select format('{} → {}', origin, dest) as corridor, * exclude (origin, dest),
       ['HIGH RISK', 'ELEVATED', 'MODERATE', 'LOW RISK'][ntile(4) over (
           order by risk_rank, value_rank, origin, origin_country_name, dest, dest_country_name, transport_mode
       )] as risk_category
from corridors
order by risk_rank, value_rank, origin, origin_country_name, dest, dest_country_name, transport_mode
