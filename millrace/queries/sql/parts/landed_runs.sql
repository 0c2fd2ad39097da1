-- The runs for which a live page or a weather response has landed.
SELECT site_id, run_at FROM known_pages WHERE history_days IS NULL
UNION
SELECT site_id, timezone('UTC', run_at) FROM weather_responses WHERE kind IN ('current', 'hourly', 'daily', 'soil')
