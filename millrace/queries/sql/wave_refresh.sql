-- Page points over stored points, less the artifacts of the 14 days before a site's last fetch.
WITH from_pages AS (
    SELECT * FROM wave_page_points
    QUALIFY row_number() OVER (
        PARTITION BY site_id, metric, measured_at ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1),
merged AS (
    SELECT
        site_id, metric, measured_at, coalesce(from_pages.reading, kept.reading) AS reading,
        CASE WHEN page_id IS NULL THEN 'stored' ELSE 'page' END AS origin
    FROM from_pages FULL JOIN wave_series_normalize kept USING (site_id, metric, measured_at)),
heights AS (SELECT * FROM merged WHERE metric = 'height'),
dropped AS (
    SELECT * FROM @judged(heights)
    JOIN (SELECT site_id, max(fetched_at) AS last_fetch FROM wave_page_points GROUP BY site_id) USING (site_id)
    WHERE spike AND measured_at >= last_fetch - INTERVAL 336 HOUR)
SELECT site_id, metric, measured_at, @time_key(measured_at) AS time_key, reading, origin
FROM merged ANTI JOIN dropped USING (site_id, metric, measured_at)
