select
    id, sku_name as "skuName", spu_id as "spuId", tm_id as "tmId", category3_id as "category3Id",
    try_cast(s.price as decimal(16, 2)) as price
from dim_sku_info s
where try_cast(s.price as decimal(16, 2)) >= 100.00
