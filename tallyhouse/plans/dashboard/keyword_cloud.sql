-- uses: keyword_window
select strftime(stt::timestamp, '%Y%m%d')::int as dt, keyword, sum(keyword_count)::bigint as ct
from keyword_window
group by all
