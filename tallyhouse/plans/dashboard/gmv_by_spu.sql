-- uses: sku_order_window
select strftime(stt::timestamp, '%Y%m%d')::int as dt, spu_name, sum(order_amount) as amount
from sku_order_window
group by all
