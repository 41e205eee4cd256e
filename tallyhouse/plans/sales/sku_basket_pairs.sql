-- uses: changelog_latest
with contents as (
    select order_id, sku_id, count(*) over (partition by sku_id) as baskets
    from (select distinct order_id, sku_id from changelog_latest where order_id is not null and sku_id is not null)
)
select
    a.sku_id, b.sku_id as other_sku_id, count(*) as pair_count, pair_count / a.baskets as confidence,
    confidence / (b.baskets / (select count(distinct order_id) from contents)) as lift
from contents a join contents b on a.order_id = b.order_id and a.sku_id <> b.sku_id
group by a.sku_id, b.sku_id, a.baskets, b.baskets
having count(*) >= 3
