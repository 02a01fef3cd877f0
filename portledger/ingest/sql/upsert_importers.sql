with latest as (
    select * exclude (importer_key) from importer_feed
    where importer_id || importer_name || country_code || country_name || is_active is not null
    qualify row_number() over (partition by importer_id order by received_at desc, feed_id desc) = 1
), amended as (
    select importer_key, latest.* exclude (feed_id, received_at) from dim_importer join latest using (importer_id)
    except select * exclude (created_at, updated_at) from dim_importer
)
select *, 'UNCHANGED' as action from dim_importer anti join amended using (importer_key)
union all
select amended.*, created_at, received_at, 'UPDATED'
from amended join latest using (importer_id) join dim_importer using (importer_key)
union all
select (select ifnull(max(importer_key), 0) from dim_importer) + row_number() over (order by received_at, feed_id),
       * exclude (feed_id, received_at), received_at, received_at, 'INSERTED'
from latest anti join dim_importer using (importer_id)
