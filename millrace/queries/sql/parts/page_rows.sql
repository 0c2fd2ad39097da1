-- The table rows with the right number of cells, as text.
WITH markup AS (
    SELECT page_id, kind, table_no, unnest(found) AS markup, generate_subscripts(found, 1) AS row_no
    FROM (SELECT *, regexp_extract_all(markup, '(?is)<tr(?:[\s/][^>]*)?>(.*?)</tr\s*>', 1) AS found FROM page_tables)),
texts AS (
    SELECT page_id, kind, table_no, row_no, list_transform(
        regexp_extract_all(markup, '(?is)<td(?:[\s/][^>]*)?>(.*?)</td\s*>', 1),
        lambda cell: regexp_replace(
            regexp_replace(cell, '<[^>]*>', '', 'g')
                .replace('&nbsp;', chr(160)).replace('&#160;', chr(160)).replace('&quot;', '"')
                .replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&'),
            '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS cells
    FROM markup)
SELECT page_id, table_no, row_no, cells, regexp_full_match(cells[1], '\d\d\.\d\d\.\d{4}[\s\p{Z}]+\d\d:\d\d') AS dated
FROM texts
WHERE len(cells) = CASE WHEN kind = 'groundwater' THEN 3 ELSE 2 END
