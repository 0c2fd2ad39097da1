-- Each event of the main gauge with the rain that caused it and the soil before that.
WITH cases AS (
    SELECT
        site_id, peak_q - base_q AS rise,
        sum(reading) FILTER (channel = 'ground_rain1_mm' AND measured_at > peak_at - INTERVAL 48 HOUR) AS rain,
        arg_max(reading, measured_at) FILTER (
            channel LIKE 'soil%' AND measured_at <= peak_at - INTERVAL 48 HOUR) AS moisture
    FROM flood_events JOIN channel_series USING (site_id)
    WHERE gauge = 6 AND channel IN ('ground_rain1_mm', 'soil_moist_point1_7_to_28cm')
        AND measured_at BETWEEN peak_at - INTERVAL 72 HOUR AND peak_at
    GROUP BY site_id, peak_at, rise)
SELECT
    floor(moisture * 50 + 1e-9)::INTEGER AS moisture_class, count(*) AS event_count, count(DISTINCT site_id) AS sites,
    avg(rain) AS mean_rain_mm, median(rise / rain) AS median_response
FROM cases
WHERE rise IS NOT NULL AND rain > 0 AND moisture BETWEEN 0 AND 1
GROUP BY ALL
