-- uses: timed_changes
select
    data['id'] as id, data['user_id'] as user_id, data['sku_id'] as sku_id,
    try_cast(regexp_extract(data['sku_num'], '^-?\d+$') as int) as sku_num,
    try_cast(data['cart_price'] as decimal(16, 2)) as cart_price, ts, msg_id
from timed_changes
where source_table = 'cart_info' and data['id'] is not null
    and change_type in ('insert', 'bootstrap-insert', 'update', 'delete')
qualify row_number() over (partition by data['id'] order by ts desc, msg_id desc) = 1 and change_type <> 'delete'
