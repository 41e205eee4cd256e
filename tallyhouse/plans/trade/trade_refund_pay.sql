-- uses: timed_changes
select
    p.msg_id, c.msg_id as claim_msg_id, o.msg_id as order_msg_id, p.data['id'] as id, o.data['user_id'] as user_id,
    p.data['order_id'] as order_id, p.data['sku_id'] as sku_id, o.data['province_id'] as province_id,
    dic_code as payment_type_code, dic_name as payment_type_name,
    try_strptime(p.data['callback_time'], '%Y-%m-%d %H:%M:%S')::date::varchar as date_id,
    p.data['callback_time'] as callback_time,
    try_cast(regexp_extract(c.data['refund_num'], '^-?\d+$') as int) as refund_num,
    try_cast(p.data['total_amount'] as decimal(16, 2)) as refund_amount, p.ts
from timed_changes p
join timed_changes c on c.source_table = 'order_refund_info'
    and c.data['order_id'] = p.data['order_id'] and c.data['sku_id'] = p.data['sku_id']
join timed_changes o on o.status = '1006' and o.data['id'] = p.data['order_id']
join base_dic on dic_code = p.data['payment_type']
where p.source_table = 'refund_payment'
