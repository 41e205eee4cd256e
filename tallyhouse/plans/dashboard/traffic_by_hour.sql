-- uses: page_views
with views as (
    select *, hour(event_time)::int as hour, row_number() over (partition by mid, day order by ts) = 1 as is_first
    from page_views
), hours as (
    select dt, unnest(range(24))::int as hour from (select distinct dt from page_views)
)
select dt, hour, count(*) filter (is_first) as uv, count(*) filter (is_entry) as sv, count(msg_id) as pv
from hours left join views using (dt, hour)
group by all
