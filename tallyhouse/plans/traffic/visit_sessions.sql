-- uses: page_views
with marked as (
    select *, is_entry or coalesce(ts - lag(ts) over (partition by mid order by ts, msg_id) > 1800000, true) as opens
    from page_views
), numbered as (
    select *, sum(opens::int) over (partition by mid order by ts, msg_id) as visit from marked
)
select
    first(msg_id order by ts, msg_id) as session_id, mid, first(ch order by ts, msg_id) as ch,
    first(page_id order by ts, msg_id) as entry_page, last(page_id order by ts, msg_id) as exit_page,
    min(ts) as start_ts, max(ts) as end_ts, count(*) as page_ct, coalesce(sum(during_time), 0)::bigint as dur_sum
from numbered
group by mid, visit
