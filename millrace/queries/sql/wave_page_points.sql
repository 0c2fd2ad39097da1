-- The chart points of the report pages.
SELECT id AS page_id, metric, pos, site_id, seen_at AS fetched_at, measured_at, reading
FROM chart_points
WHERE origin = 'page'
