-- Every entry of the time arrays, for each variable that a location holds as an array.
WITH blocks AS (
    SELECT
        *, location -> CASE WHEN kind = 'daily' THEN '$.daily' ELSE '$.hourly' END AS block,
        unnest(['precipitation', 'precipitation_sum', 'temperature_2m', 'soil_moisture_0_to_7cm',
            'soil_moisture_7_to_28cm', 'soil_moisture_28_to_100cm', 'soil_moisture_100_to_255cm']) AS variable
    FROM weather_locations
    WHERE kind <> 'current'),
arrays AS (
    SELECT
        response_id, point, variable, site_id, run_at, kind,
        json_extract_string(block, '$.time[*]') AS times,
        list_transform(json_extract(block -> ('$.' || variable), '$[*]'), lambda item: @json_number(item)) AS numbers
    FROM blocks
    WHERE json_type(block -> ('$.' || variable)) = 'ARRAY')
SELECT
    response_id, point, variable, (place - 1)::INTEGER AS pos, site_id, run_at, kind, times[place] AS time_text,
    numbers[place] AS reading, len(numbers)::INTEGER AS array_length
FROM (SELECT *, generate_subscripts(times, 1) AS place FROM arrays)
