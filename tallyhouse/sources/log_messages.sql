-- Every log message; doc is null unless the value is a JSON object.
select
    *,
    case when json_valid(msg_value) then case when json_type(msg_value) = 'OBJECT' then msg_value::json end end as doc,
    case when json_type(doc, '$.ts') in ('BIGINT', 'UBIGINT') then try_cast(doc ->> '$.ts' as bigint) end as ts,
    case when json_type(doc, '$.common.mid') in ('VARCHAR', 'BIGINT', 'UBIGINT') then doc ->> '$.common.mid' end as mid
from ods_log
