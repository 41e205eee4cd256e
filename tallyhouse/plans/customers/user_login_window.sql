-- uses: page_views
with firsts as (
    select * from page_views
    where uid is not null and (last_page_id is null or last_page_id = 'login')
    qualify row_number() over (partition by uid, day order by ts) = 1
)
select stt, edt, count(*) filter (days_away > 7) as back_ct, count(*) as uu_ct
from (select *, day - lag(day) over (partition by uid order by day) as days_away from firsts)
group by all
