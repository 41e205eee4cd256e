-- uses: page_views
select *, move_ct / sum(move_ct) over (partition by day, from_page) as share
from (
    select
        day, nullif(last_page_id, '') as from_page, page_id as to_page,
        count(*) as move_ct, count(distinct mid) as device_ct
    from page_views
    where page_id is not null
    group by all
)
