-- Gauge 2's change over the last twelve hours, applied to gauge 6.
SELECT
    main.site_id, main.slot AS issued_at, lead_h::INTEGER AS lead_h, main.q AS anchor_q,
    coming.q / arriving.q AS ratio, anchor_q * ratio AS outlook_q
FROM (SELECT *, unnest(range(1, 13)) AS lead_h FROM gauge_flow_grid WHERE gauge = 6 AND minute(slot) = 0) main
JOIN gauge_flow_grid arriving
    ON arriving.site_id = main.site_id AND arriving.gauge = 2 AND arriving.slot = main.slot - INTERVAL 12 HOUR
JOIN gauge_flow_grid coming
    ON coming.site_id = main.site_id AND coming.gauge = 2 AND coming.slot = main.slot - to_hours(12 - lead_h)
WHERE main.q IS NOT NULL AND arriving.q > 0 AND coming.q IS NOT NULL
