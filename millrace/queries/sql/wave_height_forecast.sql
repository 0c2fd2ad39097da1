-- The near forecast between the two knots of the wave curve that enclose it.
WITH knots AS (
    SELECT canal_q_m3s AS x, height_cm AS y FROM wave_curve WHERE isfinite(canal_q_m3s) AND isfinite(height_cm))
SELECT
    site_id, slot, forecast_q,
    coalesce(low.y + (high.y - low.y) * (forecast_q - low.x) / (high.x - low.x), low.y, high.y) AS forecast_cm,
    coalesce(forecast_cm >= 57 - 1e-9 AND hour(@wall(slot)) BETWEEN 8 AND 19, false) AS surfable
FROM canal_near_forecast
ASOF LEFT JOIN knots low ON forecast_q >= low.x
ASOF LEFT JOIN knots high ON forecast_q < high.x
