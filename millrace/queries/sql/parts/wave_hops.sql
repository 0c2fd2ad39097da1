-- Consecutive rows of a wave.
SELECT
    site_id, lag(gauge) OVER chain AS up_gauge, gauge AS down_gauge, lag(peak_at) OVER chain AS up_at,
    lag(peak_q) OVER chain AS up_q, lag_h, suspicious
FROM flood_wave_chains
WINDOW chain AS (PARTITION BY site_id, wave ORDER BY gauge)
QUALIFY up_gauge IS NOT NULL
