-- uses: changelog_delta, products
select
    window_start::varchar as stt, (window_start + interval 5 second)::varchar as edt, sku_id, sku_name, spu_id,
    spu_name, trademark_id, trademark_name, category1_id, category1_name, category2_id, category2_name, category3_id,
    category3_name, sum(original_amount) as original_amount, sum(activity_amount) as activity_amount,
    sum(coupon_amount) as coupon_amount, sum(order_amount) as order_amount
from (select *, time_bucket(interval 5 second, epoch_ms(ts * 1000)) as window_start from changelog_delta)
left join products using (sku_id)
group by all
