-- A profile of every table, and which one of a page holds the measurements.
WITH profiles AS (
    SELECT
        page_id, table_no::INTEGER AS table_no,
        count(row_no) AS candidate_rows,
        avg(dated::INTEGER) AS date_share,
        count(*) FILTER (cells[2] <> '' AND @page_number(cells[2]) IS NULL) AS bad_values,
        coalesce(list(array_to_string(cells, '|') ORDER BY row_no) FILTER (row_no IS NOT NULL), []) AS texts
    FROM page_tables LEFT JOIN page_rows USING (page_id, table_no)
    GROUP BY page_id, table_no)
SELECT
    * EXCLUDE (texts), texts[1:3] AS first_rows, texts[greatest(len(texts) - 2, 1):] AS last_rows,
    coalesce(date_share >= 0.95, false) AND row_number() OVER (
        PARTITION BY page_id ORDER BY date_share >= 0.95 DESC NULLS LAST, candidate_rows DESC, table_no) = 1 AS chosen
FROM profiles
