-- The readable live pages by stamp; the latest page gives the value.
SELECT
    site_id, channel, measured_at, reading, depth_m,
    count(*) OVER stamp AS times_seen, min(run_at) OVER stamp AS first_seen_at
FROM page_newest_readings
WHERE status = 'ok'
WINDOW stamp AS (PARTITION BY site_id, channel, measured_at)
QUALIFY row_number() OVER (stamp ORDER BY run_at DESC, page_id DESC) = 1
