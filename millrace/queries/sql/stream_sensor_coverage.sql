-- The runs of usable lines at most 15 minutes apart, on the UTC days that ended 75 minutes before the latest line.
WITH lines AS (
    SELECT DISTINCT site_id, metric, date_trunc('day', stamped_at) AS day_start, stamped_at FROM usable_wave_lines),
marked AS (
    SELECT *, stamped_at > lag(stamped_at) OVER in_order + INTERVAL 15 MINUTE AS begins
    FROM lines WINDOW in_order AS (PARTITION BY site_id, metric, day_start ORDER BY stamped_at)),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY site_id, metric, day_start ORDER BY stamped_at) AS stretch
    FROM marked)
SELECT site_id, metric, day_start, min(stamped_at) AS start_at, max(stamped_at) AS end_at
FROM numbered
WHERE day_start + INTERVAL 1 DAY + INTERVAL 75 MINUTE <= (SELECT max(stamped_at) FROM lines)
GROUP BY site_id, metric, day_start, stretch
