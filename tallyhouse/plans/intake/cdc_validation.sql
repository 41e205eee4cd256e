-- uses: change_messages
select
    msg_id,
    case
        when msg_value is null then 'no_value'
        when doc is null then 'not_json_object'
        when source_database is distinct from 'shop' then 'other_database'
        when m.source_table is null then 'no_table'
        when coalesce(m.op_type, '') not in ('insert', 'update') then 'other_type'
        when coalesce(cardinality(data), 0) = 0 then 'no_data'
        else 'ok'
    end as verdict,
    case when verdict = 'ok' then m.source_table end as source_table,
    case when verdict = 'ok' then m.op_type end as op_type,
    case when verdict = 'ok' then cardinality(data)::int end as field_count
from change_messages m
