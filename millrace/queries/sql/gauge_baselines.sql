-- The median of the 96 slots up to each one.
WITH medians AS (
    SELECT site_id, gauge, slot, q, CASE WHEN count(q) OVER day >= 3 THEN median(q) OVER day END AS baseline_q
    FROM gauge_flow_grid
    WINDOW day AS (PARTITION BY site_id, gauge ORDER BY slot ROWS 95 PRECEDING))
SELECT *, greatest(baseline_q * 1.25, baseline_q + 1) AS threshold_q, coalesce(q - threshold_q > 1e-9, false) AS elevated
FROM medians
