-- The elements of displays and actions, numbered from 1, beside their records.
-- uses: log_records
with lists as (
    select *, 'display' as kind, json_extract(doc, '$.displays[*]') as elements from log_records
    union all
    select *, 'action', json_extract(doc, '$.actions[*]') from log_records
)
select * exclude (elements), unnest(elements) as element, generate_subscripts(elements, 1)::int as pos
from lists
where not has_start
