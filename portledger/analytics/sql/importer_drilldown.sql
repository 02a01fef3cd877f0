select declaration_id, importer_key, importer_id, full_date, exporter_name, hs_code, origin_country_code,
       transport_mode, post_code, declared_value, duty_amount,
       row_number() over history as sequence_no,
       (sum(declared_value) over history)::decimal(25, 2) as running_value,
       (sum(duty_amount) over history)::decimal(22, 2) as running_duty,
       (full_date - lag(full_date) over history)::int as days_since_previous
from $stg_declarations
join dim_importer using (importer_key)
join dim_date using (date_key)
left join dim_exporter using (exporter_key)
left join dim_commodity using (commodity_key)
left join dim_route using (route_key)
left join dim_customs_post using (customs_post_key)
window history as (partition by importer_key order by full_date, declaration_id)
