-- Islands of elevated slots, and the first highest slot within each.
WITH active AS (SELECT * FROM gauge_baselines QUALIFY count(q) OVER (PARTITION BY site_id, gauge) >= 10),
pauses AS (
    SELECT *, slot - lag(slot) OVER (PARTITION BY site_id, gauge ORDER BY slot) AS pause FROM active WHERE elevated),
islands AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 3 HOUR) OVER (PARTITION BY site_id, gauge ORDER BY slot) AS island
    FROM pauses),
spans AS (
    SELECT site_id, gauge, min(slot) AS start_at, max(slot) AS end_at
    FROM islands GROUP BY site_id, gauge, island HAVING end_at - start_at >= INTERVAL 1 HOUR),
tops AS (
    SELECT *, max(q) OVER (PARTITION BY site_id, gauge, start_at) AS peak_q
    FROM spans JOIN active USING (site_id, gauge)
    WHERE slot BETWEEN start_at AND end_at
    QUALIFY peak_q - q <= 1e-9)
SELECT site_id, gauge, start_at, end_at, slot AS peak_at, peak_q, baseline_q AS base_q
FROM tops
QUALIFY slot = min(slot) OVER (PARTITION BY site_id, gauge, start_at)
