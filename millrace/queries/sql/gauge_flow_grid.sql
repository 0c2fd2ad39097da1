-- Every quarter-hour of each gauge, from the reading before it and the one after.
WITH readings AS (
    SELECT site_id, try_cast(channel[6] AS INTEGER) AS gauge, measured_at, reading
    FROM channel_series WHERE channel LIKE 'gauge%m3s'),
slots AS (
    SELECT site_id, gauge, unnest(generate_series(
        date_trunc('hour', min(measured_at)),
        date_trunc('hour', max(measured_at) + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND),
        INTERVAL 15 MINUTE)) AS slot
    FROM readings GROUP BY site_id, gauge),
between_readings AS (
    SELECT
        slots.*, earlier.measured_at AS t0, earlier.reading AS q0, later.measured_at AS t1, later.reading AS q1,
        count(*) FILTER (slot > t0) OVER (PARTITION BY slots.site_id, slots.gauge, t0 ORDER BY slot) AS steps
    FROM slots
    ASOF LEFT JOIN readings earlier
        ON earlier.site_id = slots.site_id AND earlier.gauge = slots.gauge AND slot >= earlier.measured_at
    ASOF LEFT JOIN readings later
        ON later.site_id = slots.site_id AND later.gauge = slots.gauge AND slot < later.measured_at)
SELECT
    site_id, gauge, slot,
    CASE WHEN slot = t0 THEN q0 WHEN steps BETWEEN 1 AND 4
        THEN coalesce(q0 + (q1 - q0) * ((epoch_us(slot) - epoch_us(t0)) / (epoch_us(t1) - epoch_us(t0))), q0) END AS q,
    CASE WHEN slot = t0 THEN 'measured' WHEN steps BETWEEN 1 AND 4 THEN 'filled' ELSE 'gap' END AS origin
FROM between_readings
