-- uses: trade_order_detail, dim_sync
select
    window_start::varchar as stt, (window_start + interval 5 second)::varchar as edt, province_id,
    province.column_value as province_name, count(distinct order_id) as order_count,
    sum(coalesce(split_total_amount, 0)) as order_amount
from (select *, time_bucket(interval 5 second, epoch_ms(ts * 1000)) as window_start from trade_order_detail)
left join dim_sync province
    on province.sink_table = 'dim_base_province' and province.column_name = 'name' and province.pk = province_id
group by all
