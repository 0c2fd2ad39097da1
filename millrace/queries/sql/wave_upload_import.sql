-- Uploaded points, less isolated spikes, over the stored heights.
WITH uploaded AS (
    SELECT * FROM wave_upload_points ANTI JOIN wave_isolated_spikes USING (upload_id, pos)
    WHERE measured_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY site_id, measured_at ORDER BY uploaded_at DESC, upload_id DESC, pos DESC) = 1),
kept AS (SELECT * FROM wave_series_normalize WHERE metric = 'height')
SELECT
    site_id, measured_at, @time_key(measured_at) AS time_key,
    coalesce(uploaded.reading, kept.reading) AS reading, upload_id
FROM uploaded FULL JOIN kept USING (site_id, measured_at)
