-- uses: searches, keyword_tokens
select stt, edt, keyword, count(*) as keyword_count
from searches join keyword_tokens using (msg_id)
group by all
