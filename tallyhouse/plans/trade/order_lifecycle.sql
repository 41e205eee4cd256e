-- uses: timed_changes
select
    data['id'] as order_id,
    last(data['user_id'] order by ts, msg_id) as user_id,
    last(data['order_status'] order by ts, msg_id) as order_status,
    min(ts) filter (change_type = 'insert') as created_ts,
    min(ts) filter (status = '1002') as paid_ts,
    min(ts) filter (status = '1003') as cancelled_ts,
    min(ts) filter (status = '1004') as completed_ts,
    min(ts) filter (status = '1005') as refund_opened_ts,
    min(ts) filter (status = '1006') as refund_closed_ts
from timed_changes
where source_table = 'order_info' and change_type in ('insert', 'update') and data['id'] is not null
group by data['id']
