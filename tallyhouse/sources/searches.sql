-- Page views that list search results.
-- uses: page_views
select *, translate(item, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as lowered
from page_views
where last_page_id in ('search', 'home') and item_type = 'keyword' and item is not null
