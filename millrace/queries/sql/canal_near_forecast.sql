-- The greatest stamped flow from 6.5 to 2.5 hours before each slot, through the transfer curve.
WITH samples AS (
    SELECT site_id, @stamp(gauge6_q_time) AS stamped_at, gauge6_q_m3s AS q FROM observations WHERE isfinite(gauge6_q_m3s)),
peaks AS (
    SELECT site_id, slot, max(q) AS peak_q
    FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, stamped_at) + to_minutes(15 * unnest(range(30))) AS slot FROM samples)
    WHERE stamped_at BETWEEN slot - INTERVAL 390 MINUTE AND slot - INTERVAL 150 MINUTE
    GROUP BY site_id, slot)
SELECT *, floor((@transfer(peak_q) + 1e-9) * 10 + 0.5) / 10 AS forecast_q FROM peaks
