-- The stream ends with the same rows as the batch query.
SELECT * FROM canal_near_forecast
