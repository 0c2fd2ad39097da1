-- The entries that change the canal's state, paired up, beside the quarter-hours between them.
WITH changes AS (
    SELECT * FROM event_log_load
    WHERE status = 'ok' AND event IN ('drain_start', 'drain_end')
    QUALIFY event <> lag(event, 1, 'drain_end') OVER (PARTITION BY site_id ORDER BY event_at, line_id)),
periods AS (
    SELECT line_id, site_id, event_at AS start_at,
           lead(event_at) OVER (PARTITION BY site_id ORDER BY event_at, line_id) AS end_at
    FROM changes QUALIFY event = 'drain_start'),
slots AS (
    SELECT *, canal_q IS NOT NULL AND forecast_q IS NOT NULL AS compared
    FROM wave_height_forecast JOIN sources_aligned USING (site_id, slot))
SELECT
    periods.*,
    count(*) FILTER (compared) AS compared_slots,
    avg(canal_q) FILTER (compared) AS mean_canal_q,
    avg(forecast_q) FILTER (compared) AS mean_forecast_q,
    count(*) FILTER (surfable AND height_cm < 57) AS lost_slots
FROM periods LEFT JOIN slots
ON slots.site_id = periods.site_id AND slot >= start_at AND slot < coalesce(end_at, 'infinity')
GROUP BY ALL
