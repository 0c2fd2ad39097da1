-- The latest number that the archive gave for each hour.
SELECT site_id, point, variable, measured_at, reading, response_id
FROM (SELECT *, @stamp(time_text) AS measured_at FROM weather_series WHERE kind = 'archive' AND isfinite(reading))
WHERE measured_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY site_id, point, variable, measured_at ORDER BY run_at DESC, response_id DESC, pos DESC) = 1
