-- The stream ends with the same series as the batch job.
SELECT * FROM wave_refresh
