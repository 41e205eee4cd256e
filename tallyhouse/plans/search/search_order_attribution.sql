-- uses: searches, placed_orders
select
    o.order_id, o.user_id, o.total_amount, s.msg_id as search_msg_id, s.item as phrase,
    o.ts - floor(s.ts / 1000)::bigint as lag_seconds
from placed_orders o
left join searches s on s.uid = o.user_id and o.ts - floor(s.ts / 1000) between 0 and 86400
qualify row_number() over (partition by o.order_id order by s.ts desc, s.msg_id desc) = 1
