-- Quantiles of each flow's ratio to the flow one and three days earlier.
SELECT
    site_id, gauge, horizon_h, count(*) AS ratios, quantile_cont(later.q / earlier.q, 0.1) AS p10,
    quantile_cont(later.q / earlier.q, 0.5) AS p50, quantile_cont(later.q / earlier.q, 0.9) AS p90
FROM (
    SELECT site_id, gauge, q, horizon_h, slot + to_hours(horizon_h) AS slot
    FROM (SELECT *, unnest([24, 72]) AS horizon_h FROM gauge_flow_grid WHERE q > 0)) earlier
JOIN gauge_flow_grid later USING (site_id, gauge, slot)
WHERE later.q IS NOT NULL
GROUP BY ALL
