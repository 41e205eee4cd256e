-- uses: trade_order_detail, dim_sync
select
    strftime(epoch_ms(ts * 1000), '%Y%m%d')::int as dt, trademark.column_value as trademark_name,
    sum(coalesce(split_original_amount, 0)) as original_amount, sum(coalesce(split_total_amount, 0)) as order_amount
from trade_order_detail l
left join dim_sync sku on sku.sink_table = 'dim_sku_info' and sku.column_name = 'tm_id' and sku.pk = l.sku_id
left join dim_sync trademark
    on trademark.sink_table = 'dim_base_trademark' and trademark.column_name = 'tm_name'
    and trademark.pk = sku.column_value
group by all
