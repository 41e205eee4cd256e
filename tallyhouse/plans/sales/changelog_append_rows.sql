-- uses: line_messages
select
    msg_id, doc ->> '$.id' as id, order_id, user_id, sku_id, doc ->> '$.sku_name' as sku_name, province_id, sku_num,
    split_original_amount, coalesce(split_activity_amount, 0) as split_activity_amount,
    coalesce(split_coupon_amount, 0) as split_coupon_amount, split_total_amount, to_timestamp(ts) as event_time
from line_messages
where doc is not null
