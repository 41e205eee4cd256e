with texts as (
    select doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words from documents
),
words as (
    select doc_id, generate_subscripts(words, 1) as position, unnest(words) as word from texts
),
passages as (
    select *, case when count(*) over ahead = 50 then md5(string_agg(word, ' ') over ahead) end as passage
    from words
    window ahead as (partition by doc_id order by position rows between current row and 49 following)
),
judged as (
    select *, passage is not null and doc_id > min(doc_id) over (partition by passage) as seen_before from passages
),
covered as (
    select *, bool_or(seen_before) over (partition by doc_id order by position rows 49 preceding) as removed from judged
)
select doc_id,
       count(word) as n_words,
       count(word) filter (removed) as n_removed,
       sha256(coalesce(string_agg(word, ' ' order by position) filter (not removed), '')) as kept_sha256
from texts
left join covered using (doc_id)
group by doc_id
