-- uses: shop_changes
select window_start::varchar as stt, (window_start + interval 5 second)::varchar as edt, count(*) as register_ct
from (
    select time_bucket(interval 5 second, coalesce(
        epoch_ms(try_cast(regexp_extract(data['create_time'], '^\d+$') as bigint)),
        try_strptime(data['create_time'], '%Y-%m-%d %H:%M:%S'))) as window_start
    from shop_changes
    where source_table = 'user_info' and change_type in ('insert', 'bootstrap-insert')
)
where window_start is not null
group by all
