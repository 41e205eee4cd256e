-- uses: merged_elements
select
    msg_id, pos, merged['mid'] as mid, merged['uid'] as uid, merged['ch'] as ch, merged['page_id'] as page_id,
    merged['action_id'] as action_id, merged['item'] as item, merged['item_type'] as item_type,
    try_cast(element ->> '$.ts' as bigint) as ts
from merged_elements
where kind = 'action'
