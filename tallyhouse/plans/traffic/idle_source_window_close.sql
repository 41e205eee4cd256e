-- Holds for a log that ended more than the idle time ago.
-- uses: page_views
select
    stt, edt,
    count(*) filter (lower(ch) is distinct from 'web') as app_pv_ct, count(*) filter (lower(ch) = 'web') as web_pv_ct
from page_views
group by all
