-- The surf sessions in a table of heights.
WITH surfable AS (
    SELECT *, measured_at - lag(measured_at) OVER (PARTITION BY site_id ORDER BY measured_at) AS pause
    FROM $1
    WHERE reading >= 57 AND hour(@wall(measured_at)) BETWEEN 8 AND 19),
runs AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 15 MINUTE) OVER (PARTITION BY site_id ORDER BY measured_at) AS run
    FROM surfable)
SELECT
    site_id, min(measured_at) AS start_at, max(measured_at) AS end_at,
    date_diff('minute', start_at, end_at) AS duration_minutes, count(*) AS point_count, max(reading) AS peak_cm
FROM runs
GROUP BY site_id, run
HAVING duration_minutes >= 30
