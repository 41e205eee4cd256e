-- uses: rule_entries, stored_dimension_rows
with steps as (
    select
        *,
        sink_table in ('dim_sku_info', 'dim_spu_info', 'dim_base_trademark', 'dim_base_category1',
            'dim_base_category2', 'dim_base_category3', 'dim_base_province') as was_stored,
        coalesce(lag(op <> 'd') over by_table, was_stored) as existed,
        bool_or(op = 'd') over by_table as ever_dropped
    from rule_entries
    where sink_type = 'dim' and sink_table is not null and sink_columns is not null
    window by_table as (partition by sink_table order by change_id)
), actions as (
    select
        *,
        case when op = 'd' then 'drop' when not existed then 'create' when op = 'u' then 'reshape' else 'keep' end
            as action
    from steps
), stored as (
    select sink_table, array_to_string(map_keys(any_value(data)), ',') as stored_columns, count(*) as stored_rows
    from stored_dimension_rows group by all
)
select
    change_id, sink_table, action, coalesce(sink_pk, 'id') as pk_column,
    case when action <> 'drop' then coalesce(
        last_value(case when action in ('create', 'reshape') then sink_columns end ignore nulls)
            over (partition by sink_table order by change_id),
        stored_columns) end as column_list,
    case when action = 'drop' then null when ever_dropped then 0 else coalesce(stored_rows, 0) end as row_count
from actions left join stored using (sink_table)
