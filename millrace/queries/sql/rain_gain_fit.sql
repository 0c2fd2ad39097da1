-- A line through the origin from the rain index to the flow that recession leaves unexplained.
WITH forecasts AS (
    SELECT *, date_trunc('hour', run_at) AS start_at, date_diff('hour', start_at, arrival_at) AS h
    FROM rain_arrival_index),
cases AS (
    SELECT
        forecasts.site_id, rain_index AS x, later.canal_q - earlier.canal_q * pow(0.961, h / 24) AS y,
        sum(x * y) OVER site / nullif(sum(x * x) OVER site, 0) AS gain
    FROM forecasts
    JOIN sources_aligned earlier ON earlier.site_id = forecasts.site_id AND earlier.slot = start_at
    JOIN sources_aligned later ON later.site_id = forecasts.site_id AND later.slot = arrival_at
    WHERE h BETWEEN 7 AND 72 AND y IS NOT NULL
    WINDOW site AS (PARTITION BY forecasts.site_id))
SELECT site_id, count(*) AS cases, gain, avg(abs(y - gain * x)) AS mae_fitted, avg(abs(y - 0.12 * x)) AS mae_default
FROM cases
GROUP BY site_id, gain
