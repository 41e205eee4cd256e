-- uses: changelog_latest, products
select
    (3 - grouping(category1_id) - grouping(category2_id) - grouping(category3_id))::int as depth,
    category1_id, category2_id, category3_id, sum(coalesce(split_total_amount, 0)) as order_amount,
    count(distinct order_id) as order_count, count(distinct user_id) as buyer_count
from changelog_latest left join products using (sku_id)
group by rollup (category1_id, category2_id, category3_id)
having count(*) > 0
