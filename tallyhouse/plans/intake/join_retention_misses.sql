-- uses: timed_changes
with placed as (
    select data['id'] as order_id, min(ts) as order_ts
    from timed_changes where inserted_into = 'order_info' group by all
), checked as (
    select 'line' as kind, 5 as allowed, data['order_id'] as order_id, *
    from timed_changes where inserted_into = 'order_detail'
    union all
    select 'payment', 1820, data['order_id'], * from timed_changes where inserted_into = 'payment_info'
    union all
    select 'cancel', 1810, data['id'], * from timed_changes where status = '1003'
)
select
    kind, day,
    count(*) filter (abs(ts - order_ts) <= allowed) as within_ct,
    count(*) filter (abs(ts - order_ts) > allowed) as beyond_ct,
    count(*) filter (order_ts is null) as no_order_ct,
    max(abs(ts - order_ts)) as max_gap
from checked left join placed using (order_id)
where cardinality(data) > 0
group by all
