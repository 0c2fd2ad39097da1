-- The lowest flow against the last groundwater level of each dry day.
WITH days AS (
    SELECT
        site_id, @wall(measured_at)::DATE AS local_day,
        max(abs(reading)) FILTER (channel = 'ground_rain1_mm') AS rain,
        min(reading) FILTER (channel = 'gauge6_q_m3s') AS y,
        arg_max(reading, measured_at) FILTER (channel = 'groundwater_level_m') AS x
    FROM channel_series
    WHERE channel IN ('ground_rain1_mm', 'gauge6_q_m3s', 'groundwater_level_m')
    GROUP BY ALL)
SELECT
    site_id, count(*) AS dry_days, avg(y) AS mean_base_q,
    CASE WHEN dry_days >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN regr_slope(y, x) END AS slope,
    CASE WHEN slope IS NOT NULL THEN corr(y, x) END AS r
FROM days
WHERE rain = 0 AND x IS NOT NULL AND y IS NOT NULL
GROUP BY site_id
