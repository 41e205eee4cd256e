-- uses: dimension_rules, dim_sync, log_split
select 'dim_sync' as job, sink_table, count(distinct pk) as row_count
from dimension_rules left join dim_sync using (sink_table)
group by sink_table
union all
select 'log_split', 'dwd_traffic_' || kind, count(msg_id)
from (select unnest(['start', 'page', 'display', 'action', 'err']) as kind) left join log_split using (kind)
group by kind
