-- Inserts and updates with a row, and the condition by which a fact rule can ask for them.
-- uses: shop_changes
select
    *,
    case
        when source_table <> 'coupon_use' or op_type <> 'update' then ''
        when old['coupon_status'] = '1401' and data['coupon_status'] = '1402'
            then '{"data": {"coupon_status": "1402"}, "old": {"coupon_status": "1401"}}'
        when old['coupon_status'] = '1402' and data['coupon_status'] = '1403'
            then '{"data": {"used_time": "not null"}}'
        else ''
    end as condition
from shop_changes
where op_type in ('insert', 'update') and cardinality(data) > 0
