-- uses: dim_sync, page_views, trade_order_detail, trade_pay_detail, refund_pay_confirmed
with facts as (
    select pk as user_id, case when column_name = 'user_level' then column_value end as user_level
    from dim_sync where sink_table = 'dim_user_info'
    union all by name
    select uid as user_id, day as login_day from page_views where last_page_id is null or last_page_id = 'login'
    union all by name
    select user_id, order_id, epoch_ms(ts * 1000)::date as order_day, split_total_amount from trade_order_detail
    union all by name
    select user_id, split_payment_amount from trade_pay_detail
    qualify msg_id = min(msg_id) over (partition by order_detail_id)
    union all by name
    select user_id, refund_amount from refund_pay_confirmed
)
select
    user_id, max(user_level) as user_level, count(distinct login_day) as login_days, max(login_day) as last_login_day,
    count(distinct order_id) as order_count, min(order_day) as first_order_day, max(order_day) as last_order_day,
    coalesce(sum(split_total_amount), 0) as ordered_amount, coalesce(sum(split_payment_amount), 0) as paid_amount,
    coalesce(sum(refund_amount), 0) as refunded_amount
from facts
where user_id is not null
group by user_id
