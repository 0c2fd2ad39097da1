-- Each minute's first timely sighting, and all late ones.
SELECT
    page_id, metric, pos, site_id, measured_at, fetched_at, reading,
    measured_at < fetched_at - INTERVAL 72 HOUR AS late
FROM wave_page_points
QUALIFY late
    OR row_number() OVER (PARTITION BY site_id, metric, measured_at, late ORDER BY fetched_at, page_id, pos) = 1
