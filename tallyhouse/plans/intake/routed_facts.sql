-- uses: accepted_changes, config_effective
select msg_id, sink_table, column_name, data[column_name] as column_value
from (
    select c.msg_id, r.sink_table, c.data, unnest(list_distinct(string_split(r.sink_columns, ','))) as column_name
    from accepted_changes c
    join config_effective r
        on r.sink_type = 'dwd' and r.source_table = c.source_table and r.source_type = c.op_type
        and coalesce(r.sink_extend, '') = c.condition
)
where map_contains(data, column_name)
