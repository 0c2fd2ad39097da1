-- Counts over the repaired cells; inserted rows get their weather from the archive as well.
WITH new_weather AS (
    SELECT site_id, channel, date_trunc('hour', @wall(slot)) AS local_hour
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT channel) FROM repaired_weather_cells)) AS channel
        FROM (SELECT DISTINCT site_id, slot FROM repaired_gauge_cells WHERE obs_id IS NULL))),
cells AS (
    SELECT site_id, channel, obs_id IS NULL AS inserted, old_value, filled, new_value FROM repaired_gauge_cells
    UNION ALL
    SELECT site_id, channel, false, old_value, filled, new_value FROM repaired_weather_cells
    UNION ALL
    SELECT site_id, channel, true, NULL, offer IS NOT NULL, offer
    FROM new_weather LEFT JOIN archive_cells USING (site_id, channel, local_hour))
SELECT
    site_id, channel AS column_name,
    count(*) FILTER (NOT inserted) AS stored_rows,
    count(*) FILTER (inserted) AS inserted_rows,
    count(*) FILTER (NOT inserted AND @present(old_value) IS NULL) AS missing_before,
    count(*) FILTER (NOT inserted AND filled) AS filled_stored,
    count(*) FILTER (inserted AND filled) AS filled_inserted,
    count(*) FILTER (@present(new_value) IS NULL) AS missing_after
FROM cells
GROUP BY site_id, channel
