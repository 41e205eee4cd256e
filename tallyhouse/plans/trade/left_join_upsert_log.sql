-- uses: shop_changes
with lines as (
    select data['id'] as id, data['sku_id'] as sku_id, msg_id as line_at
    from shop_changes where inserted_into = 'order_detail' and data['id'] is not null
    qualify msg_id = min(msg_id) over (partition by data['id'])
), activities as (
    select data['order_detail_id'] as id, data['activity_id'] as activity_id, msg_id as activity_at
    from shop_changes where inserted_into = 'order_detail_activity'
    qualify msg_id = min(msg_id) over (partition by data['order_detail_id'])
), met as (
    select * from lines left join activities using (id)
)
select id, 1 as seq, false as is_tombstone, sku_id, case when activity_at < line_at then activity_id end as activity_id
from met
union all select id, 2, true, null, null from met where activity_at > line_at
union all select id, 3, false, sku_id, activity_id from met where activity_at > line_at
