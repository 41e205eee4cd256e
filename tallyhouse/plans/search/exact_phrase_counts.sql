-- The exact counts that the frequent-phrase estimates are checked against.
-- uses: searches
select trim(lowered, ' ') as phrase, count(*) as search_ct
from searches
where phrase <> ''
group by all
