-- uses: order_line_window, order_line_province_window
with panels as (
    select stt, 'province' as panel, province_name as name, order_amount, order_count from order_line_province_window
    union all select stt, 'gmv', null, order_amount, null from order_line_window
    union all select stt, 'spu', spu_name, order_amount, null from order_line_window
    union all select stt, 'trademark', trademark_name, order_amount, null from order_line_window
)
select
    strftime(stt::timestamp, '%Y%m%d')::int as dt, panel, name, sum(order_amount) as amount,
    sum(order_count)::bigint as order_count
from panels
group by all
