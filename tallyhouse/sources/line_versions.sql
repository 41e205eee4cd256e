-- Timed versions of order lines, with unreadable amounts as zero and the message of the version before.
-- uses: line_messages
select
    msg_id, msg_key as id, order_id, sku_id, province_id, ts,
    coalesce(split_original_amount, 0) as original_amount,
    coalesce(split_activity_amount, 0) as activity_amount,
    coalesce(split_coupon_amount, 0) as coupon_amount,
    coalesce(split_total_amount, 0) as order_amount,
    lag(msg_id) over (partition by msg_key order by msg_id) as previous_msg_id
from line_messages
where ts is not null
