-- uses: changelog_latest
select
    kind, promotion_id, count(*) as line_count, count(distinct order_id) as order_count,
    sum(coalesce(split_original_amount, 0)) as original_amount, sum(coalesce(discount, 0)) as discount_amount,
    discount_amount::double / nullif(original_amount, 0)::double as subsidy_rate
from (
    select *, 'activity' as kind, activity_id as promotion_id, split_activity_amount as discount from changelog_latest
    union all
    select *, 'coupon', coupon_id, split_coupon_amount from changelog_latest
)
where promotion_id is not null
group by kind, promotion_id
