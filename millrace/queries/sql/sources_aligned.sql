-- The four sources at each quarter-hour.
WITH readings AS (
    SELECT site_id, 'flow' AS series, measured_at, reading FROM channel_series WHERE channel = 'gauge6_q_m3s'
    UNION ALL SELECT site_id, 'canal', measured_at, q_m3s FROM canal_series_load WHERE status = 'ok'
    UNION ALL SELECT site_id, 'height', measured_at, reading FROM wave_block_spikes WHERE NOT spike
    UNION ALL SELECT site_id, 'water', measured_at, reading FROM wave_series_normalize WHERE metric = 'temperature')
SELECT
    site_id, slot, max(reading) FILTER (series = 'flow') AS flow_q, max(reading) FILTER (series = 'canal') AS canal_q,
    max(reading) FILTER (series = 'height') AS height_cm, max(reading) FILTER (series = 'water') AS water_c
FROM @nearest(readings)
GROUP BY site_id, slot
