-- uses: line_messages
select
    msg_key as id, msg_id, order_id, user_id, sku_id, province_id, activity_id, coupon_id, sku_num,
    split_original_amount, split_activity_amount, split_coupon_amount, split_total_amount, ts
from line_messages
qualify msg_id = max(msg_id) over (partition by msg_key) and doc is not null
