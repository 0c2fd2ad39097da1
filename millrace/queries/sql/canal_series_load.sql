-- Each line's status; the last usable line of an instant is the ok one.
SELECT
    line_id, site_id,
    CASE WHEN measured_at IS NULL THEN 'bad_time' WHEN q_m3s IS NULL THEN 'bad_flow'
        WHEN line_id < max(line_id) FILTER (q_m3s IS NOT NULL) OVER (PARTITION BY site_id, measured_at)
        THEN 'superseded' ELSE 'ok' END AS status,
    measured_at, q_m3s, level_m
FROM (
    SELECT line_id, site_id, @stamp(time_text) AS measured_at, @present(q_m3s) AS q_m3s, @present(level_m) AS level_m
    FROM canal_readings)
