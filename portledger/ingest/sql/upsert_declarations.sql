with latest as (
    from declaration_feed
    where declaration_no is not null
    qualify row_number() over (partition by declaration_no order by received_at desc, feed_id desc) = 1
), amended as (
    select declaration_id, latest.* exclude (feed_id, received_at)
    from fact_declarations join latest using (declaration_no)
    except select * exclude (created_at, updated_at) from fact_declarations
)
select *, 'UNCHANGED' as action from fact_declarations anti join amended using (declaration_id)
union all
select amended.*, created_at, received_at, 'UPDATED'
from amended join latest using (declaration_no) join fact_declarations using (declaration_id)
union all
select (select ifnull(max(declaration_id), 0) from fact_declarations)
           + row_number() over (order by received_at, feed_id),
       * exclude (feed_id, received_at), received_at, received_at, 'INSERTED'
from latest anti join fact_declarations using (declaration_no)
