with normalised as (
    select doc_id,
           length(coalesce(text, '')) as code_points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) as text_sha256
    from documents
)
select doc_id,
       first_value(doc_id) over by_precedence as keep_id,
       count(*) over (partition by text_sha256) as group_size,
       row_number() over by_precedence = 1 as kept,
       text_sha256
from normalised
window by_precedence as (partition by text_sha256 order by code_points desc, doc_id)
