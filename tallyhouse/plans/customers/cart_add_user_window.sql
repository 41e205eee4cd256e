-- uses: trade_cart_add
select window_start::varchar as stt, (window_start + interval 5 second)::varchar as edt, count(*) as cart_add_uu_ct
from (
    select time_bucket(interval 5 second, epoch_ms(min(ts) * 1000)) as window_start
    from trade_cart_add
    where user_id is not null
    group by user_id, epoch_ms(ts * 1000)::date
)
group by all
