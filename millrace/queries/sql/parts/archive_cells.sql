-- The archive by column of the observations and local hour.
SELECT
    site_id, @wall(measured_at) AS local_hour, reading AS offer, response_id,
    CASE WHEN variable = 'precipitation' THEN 'rain_' || point || '_mm'
        WHEN variable = 'temperature_2m' THEN 'temp_' || point || '_c'
        WHEN variable LIKE 'soil%' THEN replace(variable, 'soil_moisture', 'soil_moist_' || point) END AS channel
FROM weather_archive_hours
