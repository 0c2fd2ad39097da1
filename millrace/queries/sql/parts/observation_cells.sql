-- Every value cell of the observations, with the text of its time column.
WITH numbers AS (
    SELECT obs_id, site_id, collected_at, channel, cell
    FROM observations UNPIVOT INCLUDE NULLS (cell FOR channel IN (COLUMNS('(_m3s|cm|_mm|_m|_c)$')))),
stamps AS (
    SELECT obs_id, time_column, time_text FROM observations UNPIVOT (time_text FOR time_column IN (COLUMNS('_time$')))),
instants AS (SELECT time_text, @stamp(time_text) AS stamped_at FROM (SELECT DISTINCT time_text FROM stamps))
SELECT numbers.*, @present(cell) AS reading, time_text, stamped_at
FROM numbers
LEFT JOIN stamps ON stamps.obs_id = numbers.obs_id AND time_column = CASE
    WHEN channel LIKE 'soil%' THEN 'soil_moisture_time'
    WHEN channel LIKE 'groundwater%' THEN 'groundwater_time'
    ELSE regexp_replace(channel, '_[a-z0-9]+$', '_time') END
LEFT JOIN instants USING (time_text)
