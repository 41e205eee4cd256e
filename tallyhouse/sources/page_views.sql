-- Records that show a page and are no launch.
-- uses: log_records
select *, coalesce(last_page_id, '') = '' as is_entry
from log_records
where has_page and not has_start
