-- Raw values, grid values and events of every gauge.
WITH raw AS (
    SELECT site_id, try_cast(channel[6] AS INTEGER) AS gauge, count(reading) AS raw_values
    FROM observation_cells WHERE channel LIKE 'gauge%m3s' GROUP BY ALL)
SELECT
    site_id, gauge, raw_values, coalesce(gridded, 0) AS grid_values, grid_values >= 10 AS active,
    raw_values < 10 AS sparse, coalesce(found, 0) AS event_count
FROM raw
LEFT JOIN (SELECT site_id, gauge, count(q) AS gridded FROM gauge_flow_grid GROUP BY ALL) USING (site_id, gauge)
LEFT JOIN (SELECT site_id, gauge, count(*) AS found FROM flood_events GROUP BY ALL) USING (site_id, gauge)
