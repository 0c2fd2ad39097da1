-- Rain and temperature of the last response that has current values for a run and point.
SELECT site_id, run_at, point, @json_number(rain) AS rain_mm, @json_number(temperature) AS temp_c
FROM (
    SELECT *, location -> '$.current.precipitation' AS rain, location -> '$.current.temperature_2m' AS temperature
    FROM weather_locations
    WHERE kind = 'current' AND json_type(location -> '$.current') = 'OBJECT')
QUALIFY response_id = max(response_id) OVER (PARTITION BY site_id, run_at, point)
