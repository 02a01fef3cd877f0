select feed_id,
       (select ifnull(max(declaration_id), 0) from fact_declarations)
           + row_number() over (order by received_at, feed_id) as declaration_id,
       * exclude (feed_id, received_at)
from $new_declarations
