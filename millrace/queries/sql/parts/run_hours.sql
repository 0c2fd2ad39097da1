-- The last hourly and soil series of each run and point, with the position of the run's own hour.
SELECT *, min(pos) FILTER (time_text = strftime(@wall(run_at), '%Y-%m-%dT%H:00'))
    OVER (PARTITION BY response_id, point) AS hour_pos
FROM weather_series
WHERE (kind = 'hourly' AND variable = 'precipitation' AND array_length > 0) OR (kind = 'soil' AND variable LIKE 'soil%')
QUALIFY response_id = max(response_id) OVER (PARTITION BY site_id, run_at, point, kind)
