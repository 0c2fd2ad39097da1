-- Each point's hourly rain, delayed, weighted and spread over seven hours.
WITH points(point, lag_h, weight) AS (VALUES
    ('point1', 35, 1.2), ('point2', 32, 1.1), ('point3', 27, 1.1), ('point4', 21, 1.0),
    ('point5', 18, 1.0), ('point6', 14, 0.9), ('point7', 11, 0.9)),
hours AS (
    SELECT *, date_trunc('hour', @utc_stamp(time_text)) AS hour_start
    FROM weather_series JOIN points USING (point)
    WHERE kind = 'outlook' AND variable = 'precipitation' AND hour_start IS NOT NULL
    QUALIFY pos = max(pos) OVER (PARTITION BY response_id, point, hour_start))
SELECT
    response_id, hour_start + to_hours(lag_h - d) AS arrival_at, site_id, run_at,
    sum(weight * (4 - abs(d)) * coalesce(reading, 0) / 16) AS rain_index
FROM (SELECT *, unnest(range(-3, 4)) AS d FROM hours)
GROUP BY ALL
