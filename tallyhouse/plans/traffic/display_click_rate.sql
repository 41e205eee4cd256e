-- uses: list_elements, page_views
select day, display_type, pos_id, count(*) as exposure_ct, count(*) filter (clicked) as click_ct,
    click_ct / exposure_ct as click_rate
from (
    select
        day, element ->> '$.display_type' as display_type, element ->> '$.pos_id' as pos_id,
        exists (
            select 1 from page_views v
            where v.page_id = 'good_detail' and v.mid = e.mid and v.item = (e.element ->> '$.item')
                and v.ts - e.ts between 1 and 60000
        ) as clicked
    from list_elements e
    where kind = 'display' and (element ->> '$.item_type') = 'sku_id' and (element ->> '$.item') is not null
)
group by day, display_type, pos_id
