-- The level within the band from 875.5 to 876.5 m.
SELECT
    site_id, measured_at, reading AS level_m, (reading - 875.5) * 100 AS fill_percent,
    CASE WHEN reading < 875.5 THEN 'below' WHEN reading > 876.5 THEN 'above' ELSE 'within' END AS band
FROM channel_series
WHERE channel = 'reservoir_w_m'
