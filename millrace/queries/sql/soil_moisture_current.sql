-- The four layers at the run's hour.
SELECT
    site_id, run_at, point, @stamp(time_text) AS measured_at,
    max(reading) FILTER (variable = 'soil_moisture_0_to_7cm') AS moisture_0_to_7cm,
    max(reading) FILTER (variable = 'soil_moisture_7_to_28cm') AS moisture_7_to_28cm,
    max(reading) FILTER (variable = 'soil_moisture_28_to_100cm') AS moisture_28_to_100cm,
    max(reading) FILTER (variable = 'soil_moisture_100_to_255cm') AS moisture_100_to_255cm
FROM run_hours
WHERE kind = 'soil' AND pos = coalesce(hour_pos, 0)
GROUP BY site_id, run_at, point, time_text
