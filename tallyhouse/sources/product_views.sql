-- Page views of a named product.
-- uses: page_views
select *, item as sku_id
from page_views
where page_id = 'good_detail' and item_type = 'sku_id' and item is not null
