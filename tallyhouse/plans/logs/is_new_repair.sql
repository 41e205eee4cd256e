-- uses: log_records
select
    msg_id, mid,
    first_value(case when is_new_sent = '1' then day else day - 1 end) over (partition by mid order by msg_id)
        as first_day,
    is_new_sent,
    case when is_new_sent = '1' and day <> first_day then '0' else is_new_sent end as is_new
from log_records
