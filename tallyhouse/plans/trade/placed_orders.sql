-- Each order as its first insert message described it.
-- uses: timed_changes
select
    data['id'] as order_id, data['user_id'] as user_id,
    try_cast(data['total_amount'] as decimal(16, 2)) as total_amount, ts
from timed_changes
where inserted_into = 'order_info' and data['id'] is not null
qualify msg_id = min(msg_id) over (partition by data['id'])
