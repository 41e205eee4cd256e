-- uses: page_views, is_new_repair
select
    stt, edt, vc, ch, ar, is_new,
    count(*) filter (is_first) as uv_ct, count(*) filter (is_entry) as sv_ct, count(*) as pv_ct,
    coalesce(sum(during_time), 0)::bigint as dur_sum
from (select *, row_number() over (partition by mid, day order by ts, msg_id) = 1 as is_first from page_views)
join is_new_repair using (msg_id)
group by all
