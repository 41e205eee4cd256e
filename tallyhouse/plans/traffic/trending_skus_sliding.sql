-- uses: product_views
with counts as (
    select window_start, sku_id, count(*) as view_ct
    from (
        select
            time_bucket(interval 10 minute, event_time) - to_minutes(unnest(range(0, 60, 10))) as window_start, sku_id
        from product_views
    )
    group by all
)
select
    window_start::varchar as stt, (window_start + interval 1 hour)::varchar as edt,
    (row_number() over (partition by window_start order by view_ct desc, sku_id))::int as place, sku_id, view_ct
from counts
qualify place <= 10
