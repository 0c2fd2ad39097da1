-- Every series against the measured height and against the forecast's residual.
WITH readings AS (
    SELECT site_id, channel AS series, measured_at, reading FROM channel_series
    UNION ALL SELECT site_id, 'canal', measured_at, q_m3s FROM canal_series_load WHERE status = 'ok'),
paired AS (
    SELECT site_id, series, reading AS x, aligned.height_cm AS y, residual AS e, CASE WHEN e IS NOT NULL THEN x END AS xe
    FROM @nearest(readings)
    JOIN sources_aligned aligned USING (site_id, slot)
    LEFT JOIN wave_residuals USING (site_id, slot)
    WHERE y IS NOT NULL)
SELECT
    site_id, series AS driver, count(*) AS pairs,
    CASE WHEN pairs >= 3 AND least(max(x) - min(x), max(y) - min(y)) >= 1e-9 THEN corr(x, y) END AS r_height,
    count(e) AS residual_pairs,
    CASE WHEN count(e) >= 3 AND least(max(xe) - min(xe), max(e) - min(e)) >= 1e-9 THEN corr(xe, e) END AS r_residual
FROM paired
GROUP BY site_id, series
