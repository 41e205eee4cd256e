-- uses: log_validation, cdc_validation
with verdicts as (
    select 'ods_log' as topic, msg_time, verdict, msg_id from log_validation join ods_log using (msg_id)
    union all
    select 'ods_db', msg_time, verdict, msg_id from cdc_validation join ods_db using (msg_id)
), counts as (
    select topic, make_timestamp(epoch_us(msg_time))::date as day, verdict, count(*) as message_ct,
        min(msg_id) as first_msg_id
    from verdicts
    group by all
)
select *, message_ct / sum(message_ct) over (partition by topic, day) as share
from counts
qualify verdict <> 'ok'
