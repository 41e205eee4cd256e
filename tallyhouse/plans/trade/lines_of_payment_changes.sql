-- Every change of a payment with the lines of its order that lie within the time limit.
-- uses: timed_changes, trade_order_detail
select
    p.msg_id, id as order_detail_id, order_id, user_id, sku_id, sku_name, province_id, activity_id, activity_rule_id,
    coupon_id, dic_code as payment_type_code, dic_name as payment_type_name, p.data['callback_time'] as callback_time,
    source_id, source_type as source_type_code, source_type_name, sku_num, split_original_amount,
    split_activity_amount, split_coupon_amount, split_total_amount as split_payment_amount, p.ts, p.change_type, p.old
from timed_changes p
join base_dic on dic_code = p.data['payment_type']
join trade_order_detail l on l.order_id = p.data['order_id'] and abs(l.ts - p.ts) <= 1820
where p.source_table = 'payment_info'
