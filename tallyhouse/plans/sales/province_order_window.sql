-- uses: changelog_delta, line_versions
select
    window_start::varchar as stt, (window_start + interval 5 second)::varchar as edt, v.province_id,
    p.name as province_name, count(distinct v.order_id) as order_count, sum(d.order_amount) as order_amount
from (select *, time_bucket(interval 5 second, epoch_ms(ts * 1000)) as window_start from changelog_delta) d
join line_versions v using (msg_id)
left join dim_base_province p on p.id = v.province_id
group by all
