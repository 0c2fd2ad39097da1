-- The weighted mean of the delivering points for each day of the first of them.
WITH delivered AS (
    SELECT series.*, weight::DOUBLE AS weight, point_no
    FROM weather_series series
    JOIN (VALUES ('point1', 0.35), ('point2', 0.15), ('point3', 0.20), ('point4', 0.30)) w(point, weight) USING (point)
    JOIN weather_locations USING (response_id, point)
    WHERE series.kind = 'daily' AND variable = 'precipitation_sum' AND array_length > 0
    QUALIFY response_id = max(response_id) OVER (PARTITION BY series.site_id, series.run_at)),
totals AS (
    SELECT response_id, sum(weight) AS weights, count(*) AS points, min(point_no) AS point_no
    FROM delivered WHERE pos = 0 GROUP BY response_id),
amounts AS (SELECT response_id, pos, sum(weight * coalesce(reading, 0)) AS amount FROM delivered GROUP BY ALL)
SELECT
    site_id, run_at, pos AS day_index, @date(time_text) AS forecast_date,
    floor((amount / weights + 1e-9) * 100 + 0.5) / 100 AS area_mm, points::INTEGER AS points_used
FROM delivered JOIN totals USING (response_id, point_no) JOIN amounts USING (response_id, pos)
WHERE pos < 8
