-- The band from the last near forecast and the latest outlook.
WITH anchors AS (
    SELECT site_id, now_hour, arg_max(forecast_q, slot) AS anchor_q
    FROM canal_near_forecast JOIN site_now USING (site_id)
    WHERE slot BETWEEN now_hour - INTERVAL 360 HOUR AND now_hour + INTERVAL 390 MINUTE
    GROUP BY ALL),
latest AS (
    SELECT * FROM rain_arrival_index
    QUALIFY rank() OVER (PARTITION BY site_id ORDER BY run_at DESC, response_id DESC) = 1),
ahead AS (
    SELECT *, epoch(arrival_at - now_hour) / 3600 - 6.5 AS h
    FROM latest JOIN anchors USING (site_id)
    WHERE h > 0 AND h <= 161.5)
SELECT
    site_id, arrival_at, anchor_q, rain_index, center_q, low_q, high_q,
    CASE WHEN (rain_index - 8) / 40 < 1e-9 THEN 0 ELSE least((rain_index - 8) / 40, 1) END AS chance
FROM @with_band(ahead)
