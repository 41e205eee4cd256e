-- The rule that each configuration entry is about, and the identity of that rule.
select
    change_id, change_time, op, rule.*,
    [rule.sink_type, rule.source_table, rule.source_type,
        case when rule.sink_type = 'dwd' then coalesce(rule.sink_extend, '') end] as rule_identity
from (select *, case when op = 'd' then before_row else after_row end as rule from table_process)
where rule is not null
