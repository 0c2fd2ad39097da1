-- The sensor lines with a valid stamp and a present reading.
SELECT *, date_trunc('minute', stamped_at + INTERVAL 30 SECOND) AS measured_at
FROM (SELECT *, @stamp(time_text) AS stamped_at FROM wave_readings WHERE isfinite(reading))
WHERE stamped_at IS NOT NULL
