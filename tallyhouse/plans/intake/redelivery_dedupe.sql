select msg_id, msg_time, msg_key
from ods_log
where msg_value is not null
qualify coalesce(abs(epoch_us(msg_time) - lag(epoch_us(msg_time)) over (partition by msg_value order by msg_id))
    > 600 * 1000000, true)
