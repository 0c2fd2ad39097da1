-- Dry bands from every full hour against the canal flow measured later.
WITH starts AS (
    SELECT site_id, slot AS start_at, forecast_q AS anchor_q, 0 AS rain_index, unnest([6, 12, 24, 48, 72]) AS h
    FROM canal_near_forecast WHERE minute(slot) = 0)
SELECT
    band.site_id, h AS horizon_h, count(*) AS cases, count(*) FILTER (low_q - canal_q > 1e-9) AS too_low,
    count(*) FILTER (canal_q - high_q > 1e-9) AS too_high, 1 - (too_low + too_high) / cases AS coverage,
    avg(abs(canal_q - center_q)) AS center_mae
FROM @with_band(starts) band
JOIN sources_aligned seen ON seen.site_id = band.site_id AND slot = start_at + to_hours(h)
WHERE canal_q IS NOT NULL
GROUP BY band.site_id, h
