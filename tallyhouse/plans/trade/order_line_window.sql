-- uses: trade_order_detail, dim_sync
with synced as (
    select sink_table, pk, map(list(column_name), list(column_value)) as data from dim_sync group by sink_table, pk
)
select
    window_start::varchar as stt, (window_start + interval 5 second)::varchar as edt, sku_id,
    sku.data['sku_name'] as sku_name, sku.data['spu_id'] as spu_id, spu.data['spu_name'] as spu_name,
    sku.data['tm_id'] as trademark_id, tm.data['tm_name'] as trademark_name,
    c2.data['category1_id'] as category1_id, c1.data['name'] as category1_name,
    c3.data['category2_id'] as category2_id, c2.data['name'] as category2_name,
    sku.data['category3_id'] as category3_id, c3.data['name'] as category3_name,
    sum(coalesce(split_original_amount, 0)) as original_amount,
    sum(coalesce(split_activity_amount, 0)) as activity_amount,
    sum(coalesce(split_coupon_amount, 0)) as coupon_amount,
    sum(coalesce(split_total_amount, 0)) as order_amount
from (select *, time_bucket(interval 5 second, epoch_ms(ts * 1000)) as window_start from trade_order_detail)
left join synced sku on sku.sink_table = 'dim_sku_info' and sku.pk = sku_id
left join synced spu on spu.sink_table = 'dim_spu_info' and spu.pk = sku.data['spu_id']
left join synced tm on tm.sink_table = 'dim_base_trademark' and tm.pk = sku.data['tm_id']
left join synced c3 on c3.sink_table = 'dim_base_category3' and c3.pk = sku.data['category3_id']
left join synced c2 on c2.sink_table = 'dim_base_category2' and c2.pk = c3.data['category2_id']
left join synced c1 on c1.sink_table = 'dim_base_category1' and c1.pk = c2.data['category1_id']
group by all
