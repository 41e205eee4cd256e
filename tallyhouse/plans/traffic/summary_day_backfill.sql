-- uses: page_views
select *, bool_or(pv > first_load_pv) over (partition by dt) as rebuilt
from (
    select
        dt, ch, count(*) as pv, count(distinct mid) as uv,
        count(*) filter (msg_time < timestamptz '2024-03-01 12:00:00+00') as first_load_pv
    from page_views
    group by all
)
