-- uses: traffic_window, home_detail_uv_window, user_login_window, keyword_window, routed_facts
with registrations as (
    select coalesce(
        epoch_ms(try_cast(regexp_extract(column_value, '^\d+$') as bigint)),
        try_strptime(column_value, '%Y-%m-%d %H:%M:%S'))::varchar as stt
    from routed_facts
    where sink_table = 'dwd_user_register' and column_name = 'create_time'
), summaries as (
    select *, case when is_new = '1' then uv_ct end as new_uv_ct from traffic_window
    union all by name select * from home_detail_uv_window
    union all by name select * from user_login_window
    union all by name select * from keyword_window
    union all by name select stt, 1 as register_ct from registrations where stt is not null
)
select
    strftime(stt::timestamp, '%Y%m%d')::int as dt,
    coalesce(sum(uv_ct), 0)::bigint as uv_ct, coalesce(sum(new_uv_ct), 0)::bigint as new_uv_ct,
    coalesce(sum(sv_ct), 0)::bigint as sv_ct, coalesce(sum(pv_ct), 0)::bigint as pv_ct,
    coalesce(sum(dur_sum), 0)::bigint as dur_sum, coalesce(sum(home_uv_ct), 0)::bigint as home_uv_ct,
    coalesce(sum(good_detail_uv_ct), 0)::bigint as good_detail_uv_ct, coalesce(sum(uu_ct), 0)::bigint as uu_ct,
    coalesce(sum(back_ct), 0)::bigint as back_ct, coalesce(sum(keyword_count), 0)::bigint as keyword_count,
    coalesce(sum(register_ct), 0)::bigint as register_ct
from summaries
group by dt
