-- uses: changelog_latest, products
select
    l.id, l.sku_id, sku_name, spu_name, trademark_name, category3_name, category2_name, category1_name,
    case when p.sku_id is null then 'dim_sku_info' else p.first_missing end as first_missing
from changelog_latest l left join products p on p.sku_id = l.sku_id
