-- The tails of the observations and of the heights.
WITH tails AS (
    SELECT
        site_id, 'observations' AS extract_name, obs_id AS place, obs_id,
        collected_at AS time_text, gauge6_q_m3s AS reading
    FROM observations
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY obs_id DESC) <= 350
    UNION ALL
    SELECT site_id, 'heights', epoch_us(measured_at), NULL, time_key, reading
    FROM wave_series_normalize
    WHERE metric = 'height'
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY measured_at DESC) <= 1100)
SELECT
    site_id, extract_name, row_number() OVER (PARTITION BY site_id, extract_name ORDER BY place)::INTEGER AS pos,
    obs_id, time_text, reading
FROM tails
