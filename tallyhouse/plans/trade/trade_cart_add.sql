-- uses: timed_changes
select
    msg_id, data['id'] as id, data['user_id'] as user_id, data['sku_id'] as sku_id, data['source_id'] as source_id,
    data['source_type'] as source_type_code, dic_name as source_type_name,
    if(change_type = 'insert', new_num, new_num - old_num) as sku_num, ts
from (
    select
        *,
        try_cast(regexp_extract(data['sku_num'], '^-?\d+$') as int) as new_num,
        try_cast(regexp_extract(old['sku_num'], '^-?\d+$') as int) as old_num
    from timed_changes
    where source_table = 'cart_info' and cardinality(data) > 0
)
left join base_dic on dic_code = data['source_type']
where change_type = 'insert' or (change_type = 'update' and new_num > old_num)
