-- Each site's latest run.
SELECT site_id, max(started_at) AS now_at, date_trunc('hour', now_at) AS now_hour
FROM run_starts
WHERE started_at IS NOT NULL
GROUP BY site_id
