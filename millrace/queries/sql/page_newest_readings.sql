-- The first row of each live page's measurement table.
SELECT
    page_id, site_id, run_at, channel,
    CASE WHEN row_no IS NULL THEN 'no_table' WHEN number IS NULL THEN 'bad_value'
        WHEN top.measured_at IS NULL THEN 'bad_time' ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN top.measured_at END AS measured_at,
    CASE WHEN status = 'ok' THEN number * scale END AS reading,
    CASE WHEN status = 'ok' THEN depth END AS depth_m
FROM known_pages
LEFT JOIN (SELECT * FROM chosen_rows QUALIFY row_no = min(row_no) OVER (PARTITION BY page_id)) top USING (page_id)
WHERE history_days IS NULL
