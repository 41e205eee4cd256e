-- uses: log_records
with records as (
    select
        *,
        case when json_type(doc, '$.err.error_code') in ('BIGINT', 'UBIGINT')
            then (doc ->> '$.err.error_code')::bigint end as error_code,
        case when json_type(doc, '$.start.loading_time') in ('BIGINT', 'UBIGINT')
            then (doc ->> '$.start.loading_time')::bigint end as loading_time
    from log_records
)
select
    day, vc, count(*) as record_ct, count(*) filter (has_start) as start_ct, avg(loading_time) as avg_loading_time,
    count(*) filter (has_err) as error_ct, count(distinct mid) filter (has_err) as error_device_ct,
    error_ct / record_ct as error_rate, first(error_code order by uses desc, error_code) as top_error_code
from (select *, count(error_code) over (partition by day, vc, error_code) as uses from records)
group by day, vc
