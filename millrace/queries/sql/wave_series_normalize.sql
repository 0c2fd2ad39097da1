-- The first usable line of each minute.
SELECT
    site_id, metric, measured_at, @time_key(measured_at) AS time_key,
    arg_min(reading, line_id) AS reading, count(*) AS line_count
FROM usable_wave_lines
GROUP BY site_id, metric, measured_at
