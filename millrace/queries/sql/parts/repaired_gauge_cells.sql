-- The gauge cells of all old and inserted rows, before and after the lookup in the history.
WITH history AS (SELECT * FROM page_history_series WHERE regexp_full_match(channel, 'gauge[1-7]_(q_m3s|w_cm)')),
inserted AS (
    SELECT site_id, measured_at AS slot FROM history
    EXCEPT
    SELECT site_id, slot FROM observation_slots),
cells AS (
    SELECT site_id, obs_id, slot, collected_at, channel, cell, time_text
    FROM observation_cells JOIN observation_slots USING (obs_id, site_id)
    WHERE channel LIKE 'gauge%'
    UNION ALL
    SELECT
        site_id, NULL, slot, strftime(slot, '%Y-%m-%dT%H:%M:%S+00:00'),
        unnest(flatten([['gauge' || n || '_q_m3s', 'gauge' || n || '_w_cm'] FOR n IN range(1, 8)])), NULL, NULL
    FROM inserted),
nearest AS (
    SELECT site_id, channel, measured_at + to_minutes(distance) AS slot, reading AS offer
    FROM (SELECT *, unnest(range(-8, 9)) AS distance FROM history)
    QUALIFY row_number() OVER (PARTITION BY site_id, channel, slot ORDER BY abs(distance), measured_at DESC) = 1)
SELECT
    site_id, obs_id, slot, collected_at, channel, cell AS old_value,
    @present(cell) IS NULL AND offer IS NOT NULL AS filled,
    CASE WHEN filled THEN offer ELSE cell END AS new_value,
    CASE WHEN filled THEN @local_text(slot) ELSE time_text END AS new_time
FROM cells LEFT JOIN nearest USING (site_id, channel, slot)
