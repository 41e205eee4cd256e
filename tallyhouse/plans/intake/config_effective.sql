-- uses: rule_entries
select change_id, source_table, source_type, sink_table, sink_type, sink_columns, sink_pk, sink_extend
from rule_entries
qualify change_id = max(change_id) over (partition by rule_identity) and op <> 'd'
