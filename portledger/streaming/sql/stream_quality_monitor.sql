select received_at::date as received_date,
       count(*) as deliveries,
       count(distinct feed_id) as messages,
       count(distinct feed_id) filter (
           declaration_no || date_key || importer_key || exporter_key || commodity_key || route_key
               || declared_value || weight_kg || risk_score || risk_level is null
       ) as incomplete,
       count(distinct feed_id) filter (
           full_date || buyer.importer_key || seller.exporter_key || goods.commodity_key || route.route_key
               || post.customs_post_key is null
       ) as orphaned,
       count(distinct feed_id) filter (
           not (risk_score between 0 and 100 and declared_value >= 0 and weight_kg >= 0
                and risk_level in ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL'))
       ) as out_of_range,
       count(distinct feed_id) filter (full_date + 7 < received_at::date) as late
from declaration_feed
left join dim_date using (date_key)
left join dim_importer as buyer using (importer_key)
left join dim_exporter as seller using (exporter_key)
left join dim_commodity as goods using (commodity_key)
left join dim_route as route using (route_key)
left join dim_customs_post as post using (customs_post_key)
group by 1
