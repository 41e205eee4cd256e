-- uses: visit_sessions
select
    epoch_ms(start_ts)::date as day, ch, count(*) as session_ct, count(distinct mid) as device_ct,
    avg(page_ct) as avg_pages, avg(dur_sum) as avg_duration, avg((page_ct = 1)::int) as bounce_rate
from visit_sessions
group by all
