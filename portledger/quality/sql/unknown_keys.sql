select 'date_key' as column_name, declaration_id, date_key as missing_key
from fact_declarations anti join dim_date using (date_key) where date_key is not null
union all
select 'importer_key', declaration_id, importer_key
from fact_declarations anti join dim_importer using (importer_key) where importer_key is not null
