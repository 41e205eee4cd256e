-- List elements with the fields of common and page laid over their own.
-- uses: list_elements
select
    msg_id, kind, pos, ts, element,
    map_concat(
        if(json_type(element) = 'OBJECT', element, '{}')::map(varchar, varchar),
        (doc -> '$.common')::map(varchar, varchar),
        if(has_page, (doc -> '$.page'), '{}')::map(varchar, varchar)
    ) as merged
from list_elements
