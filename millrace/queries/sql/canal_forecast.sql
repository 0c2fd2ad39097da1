-- The three layers on a fixed axis around each site's now.
SELECT site_id, slot, q_m3s AS measured_q, forecast_q, center_q, low_q, high_q, chance
FROM (SELECT site_id, now_hour + to_minutes(15 * unnest(range(-1440, 673))) AS slot FROM site_now)
LEFT JOIN (SELECT *, measured_at AS slot FROM canal_series_load WHERE status = 'ok') USING (site_id, slot)
LEFT JOIN canal_near_forecast USING (site_id, slot)
LEFT JOIN (SELECT *, arrival_at AS slot FROM rain_outlook_band) USING (site_id, slot)
