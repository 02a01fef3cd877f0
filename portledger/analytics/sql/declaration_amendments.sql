with cells as (
    from (
        select distinct feed_id, received_at, declaration_no,
               columns(* exclude (feed_id, received_at, declaration_no))::varchar
        from declaration_feed
        where declaration_no is not null
    )
    unpivot include nulls (new_value for column_name in (columns(* exclude (feed_id, received_at, declaration_no))))
)
select declaration_no, feed_id, received_at, lag(feed_id) over earlier as previous_feed_id,
       column_name, lag(new_value) over earlier as old_value, new_value
from cells
window earlier as (partition by declaration_no, column_name order by received_at, feed_id)
qualify previous_feed_id is not null and old_value is distinct from new_value
