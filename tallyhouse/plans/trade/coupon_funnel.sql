-- uses: timed_changes
with uses as (
    select *, data['id'] as id from timed_changes where source_table = 'coupon_use' and data['id'] is not null
), steps as (
    select id, old['coupon_status'] || '>' || data['coupon_status'] as step from uses where change_type = 'update'
), issued as (
    select * from uses where change_type = 'insert' qualify msg_id = min(msg_id) over (partition by id)
)
select
    day, data['coupon_id'] as coupon_id, count(*) as got_ct,
    count(*) filter (id in (select id from steps where step = '1401>1402')) as ordered_ct,
    count(*) filter (id in (select id from steps where step = '1402>1403')) as paid_ct,
    paid_ct / got_ct as paid_rate
from issued
group by day, coupon_id
