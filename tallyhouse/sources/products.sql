-- Stored products with everything that their links lead to.
select
    sku.id as sku_id, sku.sku_name, sku.spu_id, spu.spu_name, sku.tm_id as trademark_id, tm.tm_name as trademark_name,
    c2.category1_id, c1.name as category1_name, c3.category2_id, c2.name as category2_name,
    sku.category3_id, c3.name as category3_name,
    case
        when spu.id is null then 'dim_spu_info'
        when tm.id is null then 'dim_base_trademark'
        when c3.id is null then 'dim_base_category3'
        when c2.id is null then 'dim_base_category2'
        when c1.id is null then 'dim_base_category1'
    end as first_missing
from dim_sku_info sku
left join dim_spu_info spu on spu.id = sku.spu_id
left join dim_base_trademark tm on tm.id = sku.tm_id
left join dim_base_category3 c3 on c3.id = sku.category3_id
left join dim_base_category2 c2 on c2.id = c3.category2_id
left join dim_base_category1 c1 on c1.id = c2.category1_id
