-- The session that ends last in the refreshed heights.
WITH heights AS (SELECT * FROM wave_refresh WHERE metric = 'height')
SELECT site_id, max(start_at) AS slot_start, max(end_at) AS slot_end, arg_max(peak_cm, end_at) AS peak_cm
FROM (SELECT DISTINCT site_id FROM heights) LEFT JOIN @sessions(heights) USING (site_id)
GROUP BY site_id
