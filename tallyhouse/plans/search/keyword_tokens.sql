-- uses: searches
with recursive words as (
    select tm_name as word from dim_base_trademark union select name from dim_base_category3
), pieces (msg_id, keyword, rest) as (
    select msg_id, null::varchar, unnest(regexp_extract_all(item, '[\x{4e00}-\x{9fff}]+')) from searches
    union all
    select msg_id, left(rest, size), substr(rest, size + 1)
    from (
        select msg_id, rest, greatest(1, (select max(length(word)) from words where starts_with(rest, word))) as size
        from pieces
        where rest <> ''
    )
), keywords as (
    select msg_id, keyword from pieces where keyword is not null
    union
    select msg_id, unnest(regexp_extract_all(lowered, '[a-z0-9]+')) from searches
)
select msg_id, keyword, word is not null as in_dictionary
from keywords left join words on word = keyword
