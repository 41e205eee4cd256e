-- Changes of the shop's database; status is the order status that an update reached.
-- uses: change_messages
select
    msg_id, msg_time, source_table, change_type, op_type, ts, data, old,
    case when source_table = 'order_info' and change_type = 'update' and old['order_status'] is not null
        then data['order_status'] end as status,
    case when change_type = 'insert' then source_table end as inserted_into
from change_messages
where source_database = 'shop'
