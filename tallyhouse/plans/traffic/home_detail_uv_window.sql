-- uses: page_views
select
    stt, edt,
    count(*) filter (page_id = 'home') as home_uv_ct, count(*) filter (page_id = 'good_detail') as good_detail_uv_ct
from (
    select * from page_views
    where page_id in ('home', 'good_detail')
    qualify row_number() over (partition by mid, day, page_id order by ts) = 1
)
group by all
