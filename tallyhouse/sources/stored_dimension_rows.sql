-- The rows of all stored dimensions as maps.
with documents as (
    select 'dim_sku_info' as sink_table, id, to_json(d) as document from dim_sku_info d
    union all select 'dim_spu_info', id, to_json(d) from dim_spu_info d
    union all select 'dim_base_trademark', id, to_json(d) from dim_base_trademark d
    union all select 'dim_base_category1', id, to_json(d) from dim_base_category1 d
    union all select 'dim_base_category2', id, to_json(d) from dim_base_category2 d
    union all select 'dim_base_category3', id, to_json(d) from dim_base_category3 d
    union all select 'dim_base_province', id, to_json(d) from dim_base_province d
)
select sink_table, id as pk, document::map(varchar, varchar) as data from documents
