-- The latest version of every value on the history pages.
SELECT site_id, channel, measured_at, number * scale AS reading, page_id
FROM known_pages JOIN chosen_rows USING (page_id)
WHERE history_days IS NOT NULL AND measured_at IS NOT NULL AND number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY site_id, channel, measured_at ORDER BY run_at DESC, page_id DESC, row_no DESC) = 1
