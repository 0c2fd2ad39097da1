-- All lines of a series against its normalised points.
WITH lines AS (SELECT site_id, metric, count(*) AS line_count FROM wave_readings GROUP BY ALL),
points AS (
    SELECT
        site_id, metric, sum(line_count)::BIGINT AS usable, count(*) AS kept, min(reading) AS min_reading,
        max(reading) AS max_reading, min(measured_at) AS first_at, max(measured_at) AS last_at
    FROM wave_series_normalize GROUP BY ALL)
SELECT
    site_id, metric, line_count, line_count - coalesce(usable, 0) AS rejected, coalesce(usable - kept, 0) AS collapsed,
    coalesce(kept, 0) AS point_count, min_reading, max_reading, first_at, last_at
FROM lines LEFT JOIN points USING (site_id, metric)
