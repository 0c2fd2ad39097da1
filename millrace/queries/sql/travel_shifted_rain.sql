-- Each point's rain hour by hour, sorted into the day on which it arrives.
WITH points(point, travel_h, weight) AS (VALUES
    ('point1', 30, 1.2), ('point2', 27, 1.1), ('point3', 22, 1.1), ('point4', 16, 1.0),
    ('point5', 13, 1.0), ('point6', 9, 0.9), ('point7', 6, 0.9)),
amounts AS (
    SELECT
        obs_id, point, travel_h, weight, max(reading) FILTER (channel LIKE '%_6h_mm') AS early,
        max(reading) FILTER (channel LIKE '%_24h_mm') AS whole
    FROM observation_cells JOIN points ON channel[15:20] = point
    WHERE channel LIKE 'forecast_rain_%'
    GROUP BY ALL
    HAVING count(reading) = 2),
hours AS (
    SELECT *, (h + travel_h) // 24 AS day, weight * CASE WHEN h < 6 THEN early / 6 ELSE greatest(whole - early, 0) / 18 END AS mm
    FROM (SELECT *, unnest(range(24)) AS h FROM amounts))
SELECT
    obs_id, site_id, count(DISTINCT point)::INTEGER AS points_used, sum(mm * (day = 0)::INTEGER) AS day1_mm,
    sum(mm * (day = 1)::INTEGER) AS day2_mm, sum(mm * (day = 2)::INTEGER) AS day3_mm
FROM observations LEFT JOIN hours USING (obs_id)
GROUP BY obs_id, site_id
