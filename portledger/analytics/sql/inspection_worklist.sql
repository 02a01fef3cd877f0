select customs_post_key, post_code,
       (row_number() over (
           partition by customs_post_key order by risk_score desc, declared_value desc, declaration_id
       ))::int as priority,
       declaration_id, declaration_no, date_key, risk_level, risk_score, declared_value, importer_name, hs_code
from $stg_declarations
join dim_customs_post using (customs_post_key)
left join dim_importer using (importer_key)
left join dim_commodity using (commodity_key)
where is_flagged and risk_level in ('HIGH', 'CRITICAL') and ifnull(inspection_result, '') = ''
qualify priority <= 10
