-- uses: sku_order_window
select strftime(stt::timestamp, '%Y%m%d')::int as dt, sum(order_amount) as gmv
from sku_order_window
group by all
