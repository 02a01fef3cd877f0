select year, seller.country_code as exporter_country, buyer.country_code as importer_country,
       count(*) as declarations,
       sum(declared_value)::decimal(25, 2) as total_value,
       sum(weight_kg)::decimal(22, 3) as total_weight_kg,
       count(distinct (exporter_key, importer_key)) as trader_pairs,
       count(*) filter (origin_country_code <> seller.country_code) as indirect_declarations,
       sum(if(origin_country_code <> seller.country_code, declared_value, 0))::decimal(25, 2) as indirect_value
from $stg_declarations
join dim_date using (date_key)
join dim_exporter as seller using (exporter_key)
join dim_importer as buyer using (importer_key)
left join dim_route using (route_key)
group by all
