-- Each forecast beside the height measured in its slot.
SELECT site_id, slot, forecast_cm, height_cm, height_cm - forecast_cm AS residual
FROM wave_height_forecast LEFT JOIN sources_aligned USING (site_id, slot)
