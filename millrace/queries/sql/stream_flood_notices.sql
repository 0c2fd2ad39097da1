-- The waves whose last peak lies more than 30 hours before the latest run of any site.
SELECT
    site_id, min(gauge) AS first_gauge, min(peak_at) AS started_at, max(peak_at) + INTERVAL 30 HOUR AS closed_at,
    list(gauge ORDER BY gauge) AS gauges, list(peak_q ORDER BY gauge) AS peak_flows,
    epoch(max(peak_at) - min(peak_at)) / 3600 AS span_h, bool_or(suspicious) AS suspicious
FROM flood_wave_chains
GROUP BY site_id, wave
HAVING closed_at < (SELECT max(started_at) FROM run_starts)
