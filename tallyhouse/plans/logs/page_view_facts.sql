-- uses: page_views, is_new_repair
select msg_id, ts, mid, uid, vc, ch, ar, md, is_new, page_id, last_page_id, item, item_type, during_time
from page_views join is_new_repair using (msg_id, mid)
