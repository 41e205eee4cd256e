-- uses: product_views, shop_changes
with signals as (
    select data['sku_id'] as sku_id, source_table as kind, data['appraise'] as appraise
    from shop_changes
    where inserted_into in ('favor_info', 'cart_info', 'order_detail', 'comment_info') and data['id'] is not null
    qualify msg_id = max(msg_id) over (partition by source_table, data['id'])
    union all
    select sku_id, 'view', null from product_views
)
select
    sku_id, sku_name, count(*) filter (kind = 'view') as view_ct, count(*) filter (kind = 'favor_info') as favor_ct,
    count(*) filter (kind = 'cart_info') as cart_ct, count(*) filter (kind = 'order_detail') as order_line_ct,
    count(*) filter (kind = 'comment_info') as comment_ct,
    count(*) filter (kind = 'comment_info' and appraise = '1201') / nullif(comment_ct, 0) as good_rate
from signals left join dim_sku_info on id = sku_id
where sku_id is not null
group by sku_id, sku_name
