-- uses: line_versions
select
    signed.msg_id, sign, id, sku_id, ts,
    (sign * original_amount)::decimal(38, 2) as original_amount,
    (sign * activity_amount)::decimal(38, 2) as activity_amount,
    (sign * coupon_amount)::decimal(38, 2) as coupon_amount,
    (sign * order_amount)::decimal(38, 2) as order_amount
from (select msg_id, unnest([1, -1]) as sign, unnest([msg_id, previous_msg_id]) as shown from line_versions) signed
join line_versions v on v.msg_id = signed.shown
