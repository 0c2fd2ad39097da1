-- The rain of the 6 and 24 positions from the run's hour.
SELECT
    site_id, run_at, point, hour_pos IS NOT NULL AS hour_found,
    coalesce(sum(reading) FILTER (pos - coalesce(hour_pos, 0) BETWEEN 0 AND 5), 0) AS next_6h_mm,
    coalesce(sum(reading) FILTER (pos - coalesce(hour_pos, 0) BETWEEN 0 AND 23), 0) AS next_24h_mm
FROM run_hours
WHERE kind = 'hourly'
GROUP BY site_id, run_at, point, hour_pos
