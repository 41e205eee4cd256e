-- Every message of the order-line changelog with typed fields; doc is null for tombstones.
select
    msg_id, msg_time, msg_key,
    case when json_valid(msg_value) then case when json_type(msg_value) = 'OBJECT' then msg_value::json end end as doc,
    case when json_type(doc, '$.ts') in ('BIGINT', 'UBIGINT') then try_cast(doc ->> '$.ts' as bigint) end as ts,
    doc ->> '$.order_id' as order_id,
    doc ->> '$.user_id' as user_id,
    doc ->> '$.sku_id' as sku_id,
    doc ->> '$.province_id' as province_id,
    doc ->> '$.activity_id' as activity_id,
    doc ->> '$.coupon_id' as coupon_id,
    try_cast(regexp_extract(doc ->> '$.sku_num', '^-?\d+$') as int) as sku_num,
    try_cast(doc ->> '$.split_original_amount' as decimal(16, 2)) as split_original_amount,
    try_cast(doc ->> '$.split_activity_amount' as decimal(16, 2)) as split_activity_amount,
    try_cast(doc ->> '$.split_coupon_amount' as decimal(16, 2)) as split_coupon_amount,
    try_cast(doc ->> '$.split_total_amount' as decimal(16, 2)) as split_total_amount
from order_detail_changelog
