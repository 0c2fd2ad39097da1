-- Daily sums of the ground gauges and of the model's hourly means.
WITH pairs(rain_gauge, ground, model) AS (VALUES
    (1, 'ground_rain1_mm', 'rain_point1_mm'),
    (2, 'ground_rain2_mm', 'rain_point3_mm'),
    (3, 'ground_rain3_mm', 'rain_point7_mm')),
ground_days AS (
    SELECT site_id, rain_gauge, @wall(measured_at)::DATE AS local_day, sum(reading) AS ground_mm
    FROM channel_series JOIN pairs ON channel = ground GROUP BY ALL),
model_hours AS (
    SELECT site_id, rain_gauge, date_trunc('hour', measured_at) AS hour_start, avg(reading) AS amount
    FROM channel_series JOIN pairs ON channel = model GROUP BY ALL),
model_days AS (
    SELECT site_id, rain_gauge, @wall(hour_start)::DATE AS local_day, sum(amount) AS model_mm
    FROM model_hours GROUP BY ALL)
SELECT *, CASE WHEN model_mm > 0 THEN ground_mm / model_mm END AS factor
FROM ground_days JOIN model_days USING (site_id, rain_gauge, local_day)
