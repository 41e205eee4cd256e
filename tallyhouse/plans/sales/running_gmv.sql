-- uses: changelog_delta
select start::varchar as stt, amount, sum(amount) over (partition by start::date order by start) as running_amount
from (
    select date_trunc('minute', epoch_ms(ts * 1000)) as start, sum(order_amount) as amount
    from changelog_delta
    group by all
)
