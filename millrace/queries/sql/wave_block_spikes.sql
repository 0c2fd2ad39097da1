-- The normalised heights, judged for block artifacts.
WITH heights AS (SELECT site_id, measured_at, reading FROM wave_series_normalize WHERE metric = 'height')
SELECT * FROM @judged(heights)
