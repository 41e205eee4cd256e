-- uses: timed_changes
with states as (
    select
        data['id'] as sku_id, ts,
        case when change_type <> 'delete' then [data['sku_name'], data['tm_id'], data['price']] end as state
    from timed_changes
    where source_table = 'sku_info' and data['id'] is not null
        and change_type in ('insert', 'bootstrap-insert', 'update', 'delete')
    qualify msg_id = max(msg_id) over (partition by data['id'], ts)
    union all
    select id, null, [sku_name, tm_id, price] from dim_sku_info
), turns as (
    select * from states
    qualify state is distinct from lag(state) over (partition by sku_id order by ts nulls first)
)
select
    sku_id, (count(state) over in_time)::int as version, state[1] as sku_name, state[2] as tm_id, state[3] as price,
    ts as valid_from, lead(ts) over in_time as valid_to
from turns
window in_time as (partition by sku_id order by ts nulls first)
qualify state is not null
