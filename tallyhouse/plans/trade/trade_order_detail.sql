-- uses: timed_changes
with lines as (
    select * from timed_changes
    where inserted_into = 'order_detail' and data['id'] is not null
    qualify msg_id = max(msg_id) over (partition by data['id'])
)
select
    l.data['id'] as id, l.data['order_id'] as order_id, o.data['user_id'] as user_id, l.data['sku_id'] as sku_id,
    l.data['sku_name'] as sku_name, o.data['province_id'] as province_id, a.data['activity_id'] as activity_id,
    a.data['activity_rule_id'] as activity_rule_id, c.data['coupon_id'] as coupon_id,
    try_strptime(l.data['create_time'], '%Y-%m-%d %H:%M:%S')::date::varchar as date_id,
    l.data['create_time'] as create_time, l.data['source_id'] as source_id, l.data['source_type'] as source_type,
    dic_name as source_type_name, try_cast(regexp_extract(l.data['sku_num'], '^-?\d+$') as int) as sku_num,
    (sku_num * try_cast(l.data['order_price'] as decimal(16, 2)))::decimal(38, 2) as split_original_amount,
    try_cast(l.data['split_activity_amount'] as decimal(16, 2)) as split_activity_amount,
    try_cast(l.data['split_coupon_amount'] as decimal(16, 2)) as split_coupon_amount,
    try_cast(l.data['split_total_amount'] as decimal(16, 2)) as split_total_amount, l.ts
from lines l
join base_dic on dic_code = l.data['source_type']
join timed_changes o on o.inserted_into = 'order_info' and o.data['id'] = l.data['order_id'] and abs(o.ts - l.ts) <= 5
left join timed_changes a
    on a.inserted_into = 'order_detail_activity' and a.data['order_detail_id'] = l.data['id'] and abs(a.ts - l.ts) <= 5
left join timed_changes c
    on c.inserted_into = 'order_detail_coupon' and c.data['order_detail_id'] = l.data['id'] and abs(c.ts - l.ts) <= 5
qualify row_number() over (partition by l.msg_id order by o.msg_id desc, a.msg_id desc, c.msg_id desc) = 1
