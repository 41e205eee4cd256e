-- uses: trade_order_detail, trade_cancel_detail, trade_pay_detail, refund_pay_confirmed
with facts as (
    select 'ordered' as kind, ts, split_total_amount as amount, order_id from trade_order_detail
    union all
    select 'cancelled', ts, split_total_amount, null from trade_cancel_detail
    qualify msg_id = min(msg_id) over (partition by id)
    union all
    select 'paid', ts, split_payment_amount, null from trade_pay_detail
    qualify msg_id = min(msg_id) over (partition by order_detail_id)
    union all
    select 'refunded', ts, refund_amount, null from refund_pay_confirmed
)
select
    epoch_ms(ts * 1000)::date as day, count(distinct order_id) as order_count,
    coalesce(sum(amount) filter (kind = 'ordered'), 0) as ordered_amount,
    coalesce(sum(amount) filter (kind = 'cancelled'), 0) as cancelled_amount,
    coalesce(sum(amount) filter (kind = 'paid'), 0) as paid_amount,
    coalesce(sum(amount) filter (kind = 'refunded'), 0) as refunded_amount,
    paid_amount - refunded_amount as net_amount
from facts
group by day
