-- The rule in force for each dimension table.
-- uses: config_effective
select *
from config_effective
where sink_type = 'dim' and source_type = 'ALL' and sink_table is not null and sink_columns is not null
qualify change_id = max(change_id) over (partition by sink_table)
