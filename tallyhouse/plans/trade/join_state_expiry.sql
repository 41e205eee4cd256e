-- Holds for a topic that is taken in at once, so that no row is left idle.
-- uses: shop_changes
select
    l.msg_id as line_msg_id, o.msg_id as order_msg_id, l.data['order_id'] as order_id, l.data['id'] as id,
    l.data['sku_id'] as sku_id, o.data['user_id'] as user_id, o.data['province_id'] as province_id
from shop_changes l
join shop_changes o on o.inserted_into = 'order_info' and o.data['id'] = l.data['order_id']
where l.inserted_into = 'order_detail'
