-- Changes that have a commit time.
-- uses: shop_changes
select *, epoch_ms(ts * 1000)::date as day
from shop_changes
where ts is not null
