-- The sessions, with each site's last one marked.
SELECT site_id, start_at, end_at, peak_cm, end_at = max(end_at) OVER (PARTITION BY site_id) AS latest
FROM surf_sessions
