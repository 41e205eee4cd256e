-- uses: timed_changes, trade_refund_pay
with settled as (
    select * from timed_changes
    where change_type = 'update' and data['refund_status'] = '0705' and old['refund_status'] is not null
)
select id, user_id, order_id, sku_id, province_id, payment_type_name, callback_time, refund_num, refund_amount, ts
from trade_refund_pay
where msg_id in (select max(msg_id) from settled where source_table = 'refund_payment' group by data['id'])
    and claim_msg_id in (
        select max(msg_id) from settled where source_table = 'order_refund_info'
        group by data['order_id'], data['sku_id']
    )
    and order_msg_id in (select max(msg_id) from timed_changes where status = '1006' group by data['id'])
    and id is not null
