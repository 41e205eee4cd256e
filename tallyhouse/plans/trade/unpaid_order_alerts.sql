-- uses: timed_changes, placed_orders
with settlements as (
    select data['order_id'] as order_id, ts from timed_changes where inserted_into = 'payment_info'
    union all
    select data['id'], ts from timed_changes where status = '1003'
)
select order_id, user_id, total_amount, ts + 1800 as deadline_ts
from placed_orders o
where not exists (select 1 from settlements s where s.order_id = o.order_id and s.ts between o.ts and o.ts + 1800)
