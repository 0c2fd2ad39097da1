-- What became of the rows of each history page's measurement table.
SELECT
    page_id, site_id, run_at, channel,
    count(row_no) > 0 AS has_table,
    count(*) FILTER (number IS NOT NULL AND measured_at IS NOT NULL) AS readings,
    count(*) FILTER (blank) AS empty_values,
    count(*) FILTER (number IS NULL AND NOT blank) AS rejected_values,
    count(*) FILTER (number IS NOT NULL AND measured_at IS NULL) AS rejected_times
FROM known_pages LEFT JOIN chosen_rows USING (page_id)
WHERE history_days IS NOT NULL
GROUP BY page_id, site_id, run_at, channel
