-- The weather cells of the observations, before and after the lookup in the archive.
SELECT
    obs_id, site_id, channel, cell AS old_value, response_id, reading IS NULL AND offer IS NOT NULL AS filled,
    CASE WHEN filled THEN offer ELSE cell END AS new_value
FROM observation_cells
JOIN (SELECT obs_id, date_trunc('hour', @wall(started_at)) AS local_hour FROM run_starts) USING (obs_id)
LEFT JOIN archive_cells USING (site_id, channel, local_hour)
WHERE regexp_matches(channel, '^(rain|temp|soil)_')
