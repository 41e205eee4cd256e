-- uses: shop_changes
with lines as (
    select msg_id, data['id'] as id, data['sku_id'] as sku_id
    from shop_changes where inserted_into = 'order_detail' and cardinality(data) > 0
), edits as (
    select msg_id, data['id'] as sku_id, data
    from shop_changes where source_table = 'sku_info' and op_type in ('insert', 'update')
)
select
    l.msg_id, l.id, l.sku_id,
    case when e.msg_id is not null then 'change' when s.id is not null then 'stored' else 'missing' end as origin,
    e.msg_id as dim_msg_id,
    if(origin = 'change', e.data['sku_name'], s.sku_name) as sku_name,
    if(origin = 'change', e.data['tm_id'], s.tm_id) as tm_id,
    try_cast(if(origin = 'change', e.data['price'], s.price) as decimal(16, 2)) as price
from lines l
asof left join edits e on e.sku_id = l.sku_id and l.msg_id > e.msg_id
left join dim_sku_info s on s.id = l.sku_id
