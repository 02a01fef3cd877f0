select route_key, origin_country_code, origin_country_name, dest_country_code, dest_country_name, transport_mode,
       count(*) as total_declarations,
       sum(declared_value)::decimal(25, 2) as total_declared_value,
       sum(weight_kg)::decimal(22, 3) as total_weight_kg,
       sum(duty_amount)::decimal(22, 2) as total_duty_collected,
       avg(risk_score) as avg_risk_score,
       count(*) filter (is_flagged) as flagged_count,
       count(distinct importer_key) as distinct_importers,
       count(distinct commodity_key) as distinct_commodities
from fact_declarations join dim_route using (route_key)
group by all
