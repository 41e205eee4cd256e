-- uses: accepted_changes, rule_entries
select
    c.msg_id, r.change_id, r.sink_table, r.sink_type, c.op_type,
    coalesce(len(list_intersect(map_keys(c.data), string_split(r.sink_columns, ','))), 0)::int as field_count
from accepted_changes c
join rule_entries r on r.source_table = c.source_table and r.change_time <= c.msg_time
where (r.sink_type = 'dim' and r.source_type = 'ALL')
    or (r.sink_type = 'dwd' and r.source_type = c.op_type and coalesce(r.sink_extend, '') = c.condition)
qualify r.change_id = max(r.change_id) over (partition by c.msg_id, r.rule_identity) and r.op <> 'd'
