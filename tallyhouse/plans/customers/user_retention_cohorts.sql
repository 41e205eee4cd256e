-- uses: page_views, timed_changes
with members as (
    select data['id'] as uid, min(day) as cohort_day, unnest(range(1, 8))::int as day_offset
    from timed_changes where inserted_into = 'user_info' and data['id'] is not null group by data['id']
)
select
    cohort_day, day_offset, count(*) as cohort_size, count(active.uid) as retained_ct,
    retained_ct / cohort_size as retention_rate
from members
left join (select distinct uid, day from page_views) active
    on active.uid = members.uid and active.day = cohort_day + day_offset
group by cohort_day, day_offset
