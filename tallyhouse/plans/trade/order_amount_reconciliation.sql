-- uses: shop_changes
with newest as (
    select * from shop_changes
    where change_type = 'insert' and data['id'] is not null
    qualify msg_id = max(msg_id) over (partition by source_table, data['id'])
), headers as (
    select data['id'] as order_id, try_cast(data['total_amount'] as decimal(16, 2)) as header_amount
    from newest where source_table = 'order_info'
), lines as (
    select
        data['order_id'] as order_id, count(*) as all_lines,
        count(try_cast(data['split_total_amount'] as decimal(16, 2))) as readable_lines,
        sum(try_cast(data['split_total_amount'] as decimal(16, 2))) as line_amount
    from newest where source_table = 'order_detail' and data['order_id'] is not null
    group by all
)
select
    order_id,
    case
        when headers.order_id is null then 'no_header'
        when lines.order_id is null then 'no_lines'
        when header_amount is null or readable_lines < all_lines then 'unreadable_amount'
        when header_amount <> line_amount then 'mismatch'
    end as problem,
    header_amount, line_amount, coalesce(all_lines, 0) as line_count
from headers full join lines using (order_id)
where problem is not null
