-- Every database change message; doc is null unless the value is a JSON object.
select
    *,
    case when json_valid(msg_value) then case when json_type(msg_value) = 'OBJECT' then msg_value::json end end as doc,
    doc ->> '$.database' as source_database,
    doc ->> '$.table' as source_table,
    doc ->> '$.type' as change_type,
    regexp_replace(change_type, '^bootstrap-', '') as op_type,
    case when json_type(doc, '$.ts') in ('BIGINT', 'UBIGINT') then try_cast(doc ->> '$.ts' as bigint) end as ts,
    case when json_type(doc, '$.data') = 'OBJECT' then (doc -> '$.data')::map(varchar, varchar) end as data,
    case when json_type(doc, '$.old') = 'OBJECT' then (doc -> '$.old')::map(varchar, varchar) end as old
from ods_db
