-- The stream ends with the batch result.
SELECT * FROM hourly_flow_means
