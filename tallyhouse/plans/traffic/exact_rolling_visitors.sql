-- The exact counts that the sketch estimates are checked against.
-- uses: page_views
select
    day, ch, pv, uv_day,
    (select count(distinct mid) from page_views v
        where v.ch is not distinct from d.ch and d.day - v.day between 0 and 6) as uv_7d
from (select day, ch, count(*) as pv, count(distinct mid) as uv_day from page_views group by all) d
