-- uses: merged_elements
select
    msg_id, pos, merged['mid'] as mid, merged['uid'] as uid, merged['ch'] as ch, merged['page_id'] as page_id,
    merged['display_type'] as display_type, merged['item'] as item, merged['item_type'] as item_type,
    merged['pos_id'] as pos_id, try_cast(merged['order'] as int) as display_order, ts
from merged_elements
where kind = 'display'
