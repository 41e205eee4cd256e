-- uses: province_order_window
select
    strftime(stt::timestamp, '%Y%m%d')::int as dt, province_name,
    sum(order_amount) as order_amount, sum(order_count)::bigint as order_count
from province_order_window
group by all
