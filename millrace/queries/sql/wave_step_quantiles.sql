-- Quantiles of the absolute changes between heights at most ten minutes apart.
WITH steps AS (
    SELECT site_id, abs(reading - lag(reading) OVER series) AS step
    FROM wave_series_normalize
    WHERE metric = 'height'
    WINDOW series AS (PARTITION BY site_id ORDER BY measured_at)
    QUALIFY measured_at - lag(measured_at) OVER series <= INTERVAL 10 MINUTE)
SELECT
    site_id, count(*) AS step_count, quantile_cont(step, 0.5) AS p50, quantile_cont(step, 0.99) AS p99,
    quantile_cont(step, 0.999) AS p999, max(step) AS max_step, count(*) FILTER (step > 30 + 1e-9) AS jumps
FROM steps
GROUP BY site_id
