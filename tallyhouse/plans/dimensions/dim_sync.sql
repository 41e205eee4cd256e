-- uses: accepted_changes, dimension_rules, stored_dimension_rows
with versions as (
    select r.sink_table, c.data[coalesce(r.sink_pk, 'id')] as pk, c.data, c.msg_id
    from accepted_changes c join dimension_rules r using (source_table)
    union all
    select sink_table, pk, data, null from stored_dimension_rows
), newest as (
    select * from versions
    where pk is not null
    qualify row_number() over (partition by sink_table, pk order by msg_id desc nulls last) = 1
), listed as (
    select distinct sink_table, unnest(string_split(sink_columns, ',')) as column_name from dimension_rules
)
select sink_table, pk, column_name, data[column_name] as column_value
from newest join listed using (sink_table)
