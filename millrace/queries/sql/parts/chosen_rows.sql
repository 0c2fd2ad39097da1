-- The parsed rows of each page's measurement table.
SELECT
    page_id, row_no, @local(shown) AS measured_at, @page_number(cells[2]) AS number, cells[2] = '' AS blank,
    @page_number(cells[3]) AS depth
FROM (
    SELECT *, CASE WHEN dated AND right(cells[1], 5) < '24' AND cells[1][7:10] <> '0000'
        THEN try_strptime(left(cells[1], 10) || ' ' || right(cells[1], 5), '%d.%m.%Y %H:%M') END AS shown
    FROM page_rows JOIN page_diagnosis USING (page_id, table_no)
    WHERE chosen)
