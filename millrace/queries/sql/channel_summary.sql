-- The cells of each channel against its series.
WITH cells AS (
    SELECT site_id, channel, count(*) - count(reading) AS missing_cells, count(reading) AS present_cells
    FROM observation_cells GROUP BY ALL)
SELECT
    site_id, channel, missing_cells, present_cells, count(reading) AS readings, min(reading) AS min_reading,
    max(reading) AS max_reading, min(measured_at) AS first_at, max(measured_at) AS last_at
FROM cells LEFT JOIN channel_series USING (site_id, channel)
GROUP BY ALL
