-- All stamped flows by hour.
SELECT
    site_id, try_cast(channel[6] AS INTEGER) AS gauge, date_trunc('hour', stamped_at) AS hour_start,
    count(*) AS samples, avg(reading) AS mean_q
FROM observation_cells
WHERE channel LIKE 'gauge%m3s' AND reading IS NOT NULL AND stamped_at IS NOT NULL
GROUP BY ALL
