-- The forms of the stamps in the sensor and canal lines.
WITH lines AS (
    SELECT 'wave_readings' AS source_table, site_id, time_text FROM wave_readings
    UNION ALL
    SELECT 'canal_readings', site_id, time_text FROM canal_readings),
parsed AS (
    SELECT *, @stamp_clock(time_text) AS written, @stamp(time_text) AS instant, instant + INTERVAL 1 HOUR AS hour_later
    FROM lines)
SELECT
    source_table, site_id,
    CASE WHEN instant IS NULL THEN 'invalid' WHEN @stamp_offset(time_text) IS NOT NULL THEN 'offset'
        WHEN @wall(hour_later) = written THEN 'ambiguous' WHEN @wall(instant) <> written THEN 'skipped'
        ELSE 'local' END AS form,
    count(*) AS line_count, min(instant) AS first_at, max(instant) AS last_at
FROM parsed
GROUP BY ALL
