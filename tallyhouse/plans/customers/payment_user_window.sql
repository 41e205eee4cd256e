-- uses: trade_pay_detail
select
    window_start::varchar as stt, (window_start + interval 5 second)::varchar as edt,
    count(*) as payment_suc_unique_user_count, count(*) filter (is_first_day) as payment_suc_new_user_count
from (
    select
        time_bucket(interval 5 second, epoch_ms(min(ts) * 1000)) as window_start,
        min(ts) = min(min(ts)) over (partition by user_id) as is_first_day
    from trade_pay_detail
    where user_id is not null
    group by user_id, epoch_ms(ts * 1000)::date
)
group by all
