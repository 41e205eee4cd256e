-- uses: timed_changes, trade_order_detail
select
    c.msg_id, id, order_id, c.data['user_id'] as user_id, sku_id, sku_name, c.data['province_id'] as province_id,
    activity_id, activity_rule_id, coupon_id,
    try_strptime(c.data['operate_time'], '%Y-%m-%d %H:%M:%S')::date::varchar as date_id,
    c.data['operate_time'] as cancel_time, source_id, source_type as source_type_code, source_type_name, sku_num,
    split_original_amount, split_activity_amount, split_coupon_amount, split_total_amount, c.ts
from timed_changes c
join trade_order_detail l on l.order_id = c.data['id'] and abs(l.ts - c.ts) <= 1810
where c.status = '1003'
