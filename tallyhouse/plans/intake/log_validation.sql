-- uses: log_messages
select
    msg_id,
    case
        when msg_value is null then 'no_value'
        when doc is null then 'not_json_object'
        when m.ts is null then 'no_ts'
        when m.mid is null then 'no_device'
        else 'ok'
    end as verdict,
    case when verdict = 'ok' then m.mid end as mid,
    case when verdict = 'ok' then m.ts end as ts
from log_messages m
