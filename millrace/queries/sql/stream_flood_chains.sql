-- The waves, named by their first peak.
SELECT
    site_id, min(gauge) OVER chain AS first_gauge, min(peak_at) OVER chain AS started_at,
    gauge, peak_at, peak_q, lag_h, suspicious
FROM flood_wave_chains
WINDOW chain AS (PARTITION BY site_id, wave)
