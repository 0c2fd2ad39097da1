-- The speed at each peak against its time to the next gauge.
SELECT
    hop.site_id, up_gauge, count(*) AS pairs, avg(speed) AS mean_speed, avg(lag_h) AS mean_lag_h,
    CASE WHEN pairs >= 3 AND min(speed) < max(speed) AND min(lag_h) < max(lag_h) THEN corr(speed, lag_h) END AS r
FROM wave_hops hop
JOIN relative_speed seen ON seen.site_id = hop.site_id AND station = 'gauge' || up_gauge AND measured_at = up_at
WHERE down_gauge = up_gauge + 1 AND speed IS NOT NULL
GROUP BY hop.site_id, up_gauge
