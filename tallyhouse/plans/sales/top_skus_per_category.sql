-- uses: changelog_latest, products
select
    day, category1_id,
    (row_number() over (partition by day, category1_id order by order_amount desc, sku_id))::int as place,
    sku_id, sku_name, order_amount, quantity
from (
    select
        epoch_ms(ts * 1000)::date as day, sku_id,
        sum(coalesce(split_total_amount, 0)) as order_amount, sum(coalesce(sku_num, 0))::bigint as quantity
    from changelog_latest
    where sku_id is not null and ts is not null
    group by all
)
left join products using (sku_id)
qualify place <= 3
