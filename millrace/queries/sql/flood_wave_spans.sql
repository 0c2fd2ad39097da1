-- Each wave from its first gauge to its last.
SELECT
    site_id, wave, min(gauge) AS first_gauge, max(gauge) AS last_gauge, count(*)::INTEGER AS gauges,
    arg_min(peak_at, gauge) AS started_at, sum(lag_h) AS span_h, arg_min(peak_q, gauge) AS first_q,
    arg_max(peak_q, gauge) AS last_q, bool_or(suspicious) AS suspicious
FROM flood_wave_chains
GROUP BY site_id, wave
