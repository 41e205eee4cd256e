-- uses: timed_changes
select
    c.msg_id, o.msg_id as order_msg_id, c.data['id'] as id, c.data['user_id'] as user_id,
    c.data['order_id'] as order_id, c.data['sku_id'] as sku_id, o.data['province_id'] as province_id,
    try_strptime(c.data['create_time'], '%Y-%m-%d %H:%M:%S')::date::varchar as date_id,
    c.data['create_time'] as create_time, kind.dic_code as refund_type_code, kind.dic_name as refund_type_name,
    reason.dic_code as refund_reason_type_code, reason.dic_name as refund_reason_type_name,
    c.data['refund_reason_txt'] as refund_reason_txt,
    try_cast(regexp_extract(c.data['refund_num'], '^-?\d+$') as int) as refund_num,
    try_cast(c.data['refund_amount'] as decimal(16, 2)) as refund_amount, c.ts
from timed_changes c
join timed_changes o on o.status = '1005' and o.data['id'] = c.data['order_id'] and abs(o.ts - c.ts) <= 5
join base_dic kind on kind.dic_code = c.data['refund_type']
join base_dic reason on reason.dic_code = c.data['refund_reason_type']
where c.inserted_into = 'order_refund_info'
