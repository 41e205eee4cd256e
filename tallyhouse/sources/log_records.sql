-- Valid log records with their fields, their day and their five-second window.
-- uses: log_messages
select
    msg_id, msg_time, doc, ts, mid,
    doc ->> '$.common.uid' as uid,
    doc ->> '$.common.vc' as vc,
    doc ->> '$.common.ch' as ch,
    doc ->> '$.common.ar' as ar,
    doc ->> '$.common.md' as md,
    doc ->> '$.common.is_new' as is_new_sent,
    json_type(doc, '$.start') is not distinct from 'OBJECT' as has_start,
    json_type(doc, '$.page') is not distinct from 'OBJECT' as has_page,
    json_type(doc, '$.err') is not distinct from 'OBJECT' as has_err,
    doc ->> '$.page.page_id' as page_id,
    doc ->> '$.page.last_page_id' as last_page_id,
    doc ->> '$.page.item' as item,
    doc ->> '$.page.item_type' as item_type,
    case when json_type(doc, '$.page.during_time') in ('BIGINT', 'UBIGINT')
        then try_cast(doc ->> '$.page.during_time' as bigint) end as during_time,
    epoch_ms(ts) as event_time,
    event_time::date as day,
    strftime(event_time, '%Y%m%d')::int as dt,
    time_bucket(interval 5 second, event_time)::varchar as stt,
    (time_bucket(interval 5 second, event_time) + interval 5 second)::varchar as edt
from log_messages
where ts is not null and mid is not null
