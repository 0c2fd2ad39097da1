-- The usable lines by quarter-hour.
SELECT
    site_id, metric, time_bucket(INTERVAL 15 MINUTE, stamped_at) AS window_start, count(*) AS line_count,
    avg(reading) AS mean_reading, min(reading) AS min_reading, max(reading) AS max_reading
FROM usable_wave_lines
GROUP BY ALL
