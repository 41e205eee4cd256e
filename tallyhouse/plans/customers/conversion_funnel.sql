-- uses: page_views, timed_changes, trade_cart_add
with viewed as (
    select uid as user_id, day, floor(min(ts) / 1000) as reached
    from page_views where page_id = 'good_detail' and uid is not null group by all
), carted as (
    select s.user_id, s.day, min(e.ts) as reached
    from viewed s
    join trade_cart_add e on e.user_id = s.user_id and epoch_ms(e.ts * 1000)::date = s.day and e.ts >= s.reached
    group by all
), ordered as (
    select s.user_id, s.day, min(e.ts) as reached
    from carted s join timed_changes e on e.data['user_id'] = s.user_id and e.day = s.day and e.ts >= s.reached
    where e.inserted_into = 'order_info'
    group by all
), paid as (
    select s.user_id, s.day, min(e.ts) as reached
    from ordered s join timed_changes e on e.data['user_id'] = s.user_id and e.day = s.day and e.ts >= s.reached
    where e.inserted_into = 'payment_info'
    group by all
)
select
    day, count(*) as view_users, count(carted.reached) as cart_users, count(ordered.reached) as order_users,
    count(paid.reached) as pay_users
from viewed
left join carted using (user_id, day)
left join ordered using (user_id, day)
left join paid using (user_id, day)
group by day
