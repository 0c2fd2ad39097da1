-- Every table of every distinct page whose channel is known.
SELECT page_id, kind, unnest(found) AS markup, generate_subscripts(found, 1) - 1 AS table_no
FROM (
    SELECT DISTINCT page_id, kind, regexp_extract_all(html, '(?is)<table(?:[\s/][^>]*)?>(.*?)</table\s*>', 1) AS found
    FROM gauge_pages JOIN channels USING (channel))
