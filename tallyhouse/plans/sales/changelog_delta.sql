-- uses: line_versions
select
    v.msg_id, v.id, v.sku_id, v.ts,
    (v.original_amount - coalesce(p.original_amount, 0))::decimal(38, 2) as original_amount,
    (v.activity_amount - coalesce(p.activity_amount, 0))::decimal(38, 2) as activity_amount,
    (v.coupon_amount - coalesce(p.coupon_amount, 0))::decimal(38, 2) as coupon_amount,
    (v.order_amount - coalesce(p.order_amount, 0))::decimal(38, 2) as order_amount
from line_versions v left join line_versions p on p.msg_id = v.previous_msg_id
