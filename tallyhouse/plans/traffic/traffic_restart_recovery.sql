-- uses: traffic_window
select
    strftime(stt::timestamp, '%Y%m%d')::int as dt, is_new,
    sum(uv_ct)::bigint as uv, sum(sv_ct)::bigint as sv, sum(pv_ct)::bigint as pv, sum(dur_sum)::bigint as dur_sum
from traffic_window
group by all
