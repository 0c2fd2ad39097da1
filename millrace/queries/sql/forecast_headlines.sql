-- One figure from each layer of the chart.
WITH measured AS (
    SELECT site_id, arg_max(q_m3s, measured_at) AS canal_q, max(measured_at) AS canal_at
    FROM canal_series_load WHERE status = 'ok' GROUP BY site_id),
coming AS (
    SELECT site_id, max(forecast_q) AS max_forecast_q
    FROM canal_near_forecast JOIN site_now USING (site_id)
    WHERE slot > now_at AND slot <= now_at + INTERVAL 390 MINUTE
    GROUP BY site_id),
best AS (
    SELECT * FROM (SELECT * FROM rain_outlook_band QUALIFY max(chance) OVER (PARTITION BY site_id) - chance <= 1e-9)
    QUALIFY arrival_at = min(arrival_at) OVER (PARTITION BY site_id))
SELECT
    site_id, now_at, canal_q, floor((epoch_us(now_at) - epoch_us(canal_at)) / 3.6e9 + 0.5)::BIGINT AS canal_age_h,
    coalesce(canal_age_h > 72, false) AS stale, max_forecast_q, arrival_at AS best_at, low_q AS best_low_q,
    high_q AS best_high_q, chance AS best_chance, reading AS flow_q, age_minutes AS flow_age_minutes
FROM site_now
LEFT JOIN measured USING (site_id)
LEFT JOIN coming USING (site_id)
LEFT JOIN best USING (site_id)
LEFT JOIN (SELECT * FROM latest_readings WHERE channel = 'gauge6_q_m3s') USING (site_id)
