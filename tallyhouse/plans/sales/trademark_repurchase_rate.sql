-- uses: changelog_latest, products
select
    trademark_id, trademark_name, count(*) as buyer_count, count(*) filter (purchases > 1) as repeat_buyer_count,
    repeat_buyer_count / buyer_count as repurchase_rate
from (
    select trademark_id, trademark_name, user_id, count(distinct order_id) as purchases
    from changelog_latest left join products using (sku_id)
    where user_id is not null and order_id is not null
    group by all
)
group by trademark_id, trademark_name
