-- uses: page_views
select
    msg_id, mid, ch, page_id, ts,
    case
        when coalesce(lead(ts) over in_time - ts > 10000, true) then 'timeout'
        when lead(is_entry) over in_time then 'new_entry'
    end as reason
from page_views
window in_time as (partition by mid order by ts, msg_id)
qualify is_entry and reason is not null
