-- uses: shop_changes
select
    msg_id, data['user_id'] as user_id, data['order_id'] as order_id, data['payment_type'] as payment_type,
    data['callback_time'] as callback_time, old['callback_time'] as old_callback_time, ts
from shop_changes
where source_table = 'payment_info' and change_type = 'update' and map_contains(old, 'callback_time')
