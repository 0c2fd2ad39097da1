-- Trailing means of the residuals, blended 5 to 3 to 2.
WITH means AS (
    SELECT site_id, slot, forecast_cm, list_transform([
        avg(residual) OVER (PARTITION BY site_id ORDER BY slot RANGE INTERVAL 59 MINUTE PRECEDING),
        avg(residual) OVER (PARTITION BY site_id ORDER BY slot RANGE INTERVAL 359 MINUTE PRECEDING),
        avg(residual) OVER (PARTITION BY site_id ORDER BY slot RANGE INTERVAL 4319 MINUTE PRECEDING)],
        lambda mean: CASE WHEN abs(mean) <= 1e-9 THEN 0 ELSE mean END) AS biases
    FROM wave_residuals)
SELECT
    site_id, slot, forecast_cm, biases[1] AS bias_1h, biases[2] AS bias_6h, biases[3] AS bias_72h,
    coalesce(0.5 * bias_1h + 0.3 * bias_6h + 0.2 * bias_72h, 0.6 * bias_6h + 0.4 * bias_72h, bias_72h, 0)
        AS correction_cm,
    forecast_cm + correction_cm AS corrected_cm
FROM means
