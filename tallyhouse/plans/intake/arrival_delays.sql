-- The exact delay of every timed message, which the estimated quantiles are checked against.
-- uses: log_messages, change_messages, line_messages
select topic, epoch_ms(epoch_ms(msg_time))::date as day, epoch_us(msg_time) // 1000 - millis as delay
from (
    select 'ods_log' as topic, msg_time, ts as millis from log_messages
    union all select 'ods_db', msg_time, ts * 1000 from change_messages
    union all select 'order_detail_changelog', msg_time, ts * 1000 from line_messages
)
where millis is not null
