-- The residuals within each look-back window.
SELECT
    wanted.site_id, window_h, count(residual) AS pairs, avg(abs(residual)) AS mae_cm,
    avg(((height_cm >= 57 - 1e-9) = (forecast_cm >= 57 - 1e-9))::INTEGER) AS hit_rate
FROM (SELECT *, unnest([0, 1, 6, 24, 72]) AS window_h FROM site_now) wanted
LEFT JOIN wave_residuals seen
    ON seen.site_id = wanted.site_id AND (window_h = 0 OR slot BETWEEN now_at - to_hours(window_h) AND now_at)
GROUP BY ALL
