select *,
       (select ifnull(max(declaration_id), 0) from fact_declarations)
           + row_number() over (order by received_at, feed_id) as declaration_id
from (select distinct feed_id, received_at, declaration_no from declaration_feed)
