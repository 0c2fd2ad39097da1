-- Each section's time, and the sum down to gauge 6 where no section is missing.
WITH sections AS (
    SELECT grid.site_id, gauge, slot, q, t10_h * pow(q / 10, -b) AS raw_h
    FROM gauge_flow_grid grid JOIN travel_time_power_law law ON law.site_id = grid.site_id AND up_gauge = gauge
    WHERE q > 0 AND b IS NOT NULL)
SELECT
    site_id, gauge, slot, q, @present(raw_h) AS section_h,
    CASE WHEN count(section_h) OVER below = 7 - gauge THEN sum(section_h) OVER below END AS remaining_h
FROM sections
WINDOW below AS (PARTITION BY site_id, slot ORDER BY gauge ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
