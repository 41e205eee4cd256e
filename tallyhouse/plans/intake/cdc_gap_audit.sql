-- uses: timed_changes
with steps as (
    select
        msg_id, source_table, change_type, ts, old,
        case when source_table = 'ware_stock' then data['sku_id'] else data['id'] end as row_id,
        list_sort([e for e in map_entries(data) if e.value is not null]) as filled,
        list_sort(coalesce([e for e in map_entries(old) if e.value is not null], [])) as replaced
    from timed_changes
    where source_table is not null and row_id is not null
        and change_type in ('insert', 'bootstrap-insert', 'update', 'delete')
    qualify msg_id = min(msg_id) over (partition by source_table, change_type, ts, filled, replaced)
), chained as (
    select
        *,
        case when change_type = 'update' and old is not null
            then [e for e in filled if not map_contains(old, e.key)] || replaced else filled end as expected,
        lag({'msg_id': msg_id, 'change_type': change_type, 'filled': filled}) over (
            partition by source_table, row_id order by ts, change_type = 'delete', change_type = 'update', msg_id
        ) as previous
    from steps
), compared as (
    select
        *,
        list_unique(
            [e.key for e in expected if not list_contains(previous.filled, e)]
            || [e.key for e in previous.filled if not list_contains(expected, e)]
        )::int as differing
    from chained
)
select
    msg_id, source_table, row_id,
    case
        when previous is null then 'no_history'
        when previous.change_type = 'delete' then 'after_delete'
        when differing > 0 then 'mismatch'
    end as problem,
    previous.msg_id as previous_msg_id,
    case when problem = 'mismatch' then differing end as differing_ct
from compared
where change_type in ('update', 'delete') and problem is not null
