-- uses: trade_order_refund, products
select
    window_start::varchar as stt, (window_start + interval 5 second)::varchar as edt, trademark_id, trademark_name,
    category1_id, category1_name, category2_id, category2_name, category3_id, category3_name, user_id,
    count(distinct order_id) as refund_count
from (select *, time_bucket(interval 5 second, epoch_ms(ts * 1000)) as window_start from trade_order_refund)
left join products using (sku_id)
group by all
