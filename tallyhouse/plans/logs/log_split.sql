-- uses: log_records, list_elements, is_new_repair
with written as (
    select msg_id, 'start' as kind, 0 as pos, ts from log_records where has_start
    union all select msg_id, 'page', 0, ts from log_records where has_page and not has_start
    union all select msg_id, 'err', 0, ts from log_records where has_err and not has_start
    union all select msg_id, kind, pos, if(kind = 'action', try_cast((element -> '$.ts')::varchar as bigint), ts)
    from list_elements
)
select
    msg_id, kind, pos, r.mid, r.uid, flag.is_new, r.page_id,
    case when kind in ('start', 'err') then r.doc ->> '$.err.error_code' end as error_code, written.ts
from written join log_records r using (msg_id) join is_new_repair flag using (msg_id)
