-- What every run expects, less what it got, with the number of documents that were fetched for it.
WITH expected(kind, source) AS (
    SELECT 'page', channel FROM channels
    UNION ALL SELECT 'current', 'point' || unnest([1, 3, 7, 8, 9, 10])
    UNION ALL SELECT 'hourly', 'point' || unnest(range(1, 8))
    UNION ALL SELECT 'daily', 'point' || unnest(range(1, 5))
    UNION ALL SELECT 'soil', 'point' || unnest([1, 8])),
delivered(site_id, run_at, kind, source) AS (
    SELECT site_id, run_at, 'page', channel FROM page_newest_readings WHERE status = 'ok'
    UNION SELECT site_id, run_at, 'current', point FROM weather_current
    UNION SELECT site_id, run_at, 'hourly', point FROM rain_horizon_sums
    UNION SELECT site_id, run_at, 'soil', point FROM soil_moisture_current
    UNION SELECT site_id, run_at, kind, point FROM weather_series
    WHERE kind = 'daily' AND variable = 'precipitation_sum' AND array_length > 0),
fetched(site_id, run_at, kind, source, document_id) AS (
    SELECT site_id, run_at, 'page', channel, page_id FROM known_pages WHERE history_days IS NULL
    UNION SELECT site_id, timezone('UTC', run_at), kind, unnest(points), response_id FROM weather_responses)
SELECT site_id, run_at, kind, source, count(document_id) AS fetches
FROM (SELECT * FROM landed_runs, expected EXCEPT SELECT * FROM delivered)
LEFT JOIN fetched USING (site_id, run_at, kind, source)
GROUP BY ALL
