-- uses: page_views
select stt, edt, count(*) filter (is_late is not true) as pv_ct, count(*) filter (is_late) as late_ct
from (
    select
        stt, edt,
        max(ts) over (order by msg_id rows between unbounded preceding and 1 preceding)
            >= epoch_ms(edt::timestamp) + 3000 as is_late
    from page_views
)
group by all
