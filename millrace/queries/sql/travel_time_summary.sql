-- The hops of each pair of gauges.
SELECT
    site_id, up_gauge, down_gauge, count(*) AS hops, median(lag_h) AS median_h, min(lag_h) AS min_h,
    max(lag_h) AS max_h, count(*) FILTER (suspicious) AS suspicious_hops
FROM wave_hops
GROUP BY ALL
