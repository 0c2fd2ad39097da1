-- Uploaded readings far from the mean of two neighbours that nearly agree.
SELECT
    upload_id, pos, site_id, measured_at, reading,
    lag(reading) OVER file AS previous_reading, lead(reading) OVER file AS next_reading
FROM wave_upload_points
WINDOW file AS (PARTITION BY upload_id ORDER BY pos)
QUALIFY abs(reading - (previous_reading + next_reading) / 2) > 15 + 1e-9
    AND abs(previous_reading - next_reading) < 5 - 1e-9
