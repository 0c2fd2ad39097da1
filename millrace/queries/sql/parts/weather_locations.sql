-- The location that each distinct response has for each of its points.
WITH bodies AS (
    SELECT DISTINCT
        response_id, site_id, timezone('UTC', run_at) AS run_at, kind, points,
        coalesce(@json_items(body), [try_cast(body AS JSON)]) AS locations
    FROM weather_responses),
paired AS (SELECT *, unnest(points) AS point, generate_subscripts(points, 1) AS point_no FROM bodies)
SELECT response_id, site_id, run_at, kind, point, point_no, locations[point_no] AS location
FROM paired
WHERE point IS NOT NULL
QUALIFY point_no = min(point_no) OVER (PARTITION BY response_id, point)
