select distinct feed_id, received_at, declaration_no, importer_id, hs_code, post_code, level as risk_level,
       case when is_prohibited then 'PROHIBITED_GOODS'
            when level = 'CRITICAL' then 'CRITICAL_RISK'
            when is_flagged then null
            when level = 'HIGH' then 'UNFLAGGED_HIGH_RISK'
            when is_restricted then 'UNFLAGGED_RESTRICTED' end as reason
from (select *, upper(trim(risk_level, ' ')) as level from declaration_feed)
left join dim_commodity using (commodity_key)
left join dim_importer using (importer_key)
left join dim_customs_post using (customs_post_key)
where reason is not null
