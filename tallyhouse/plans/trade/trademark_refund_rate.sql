-- uses: trade_order_detail, trade_order_refund, products
with ordered as (
    select distinct trademark_id, trademark_name, order_id from trade_order_detail left join products using (sku_id)
), claimed as (
    select distinct trademark_id, order_id from trade_order_refund left join products using (sku_id)
)
select
    o.trademark_id, o.trademark_name, count(*) as order_count, count(c.order_id) as refund_order_count,
    refund_order_count / order_count as refund_rate
from ordered o
left join claimed c on c.order_id = o.order_id and c.trademark_id is not distinct from o.trademark_id
group by o.trademark_id, o.trademark_name
