-- The aligned rows of an entry's day or quarter-hour.
SELECT
    line_id, entry.site_id, event_at, event, count(slot) AS slots, avg(flow_q) AS mean_flow_q,
    avg(canal_q) AS mean_canal_q, max(height_cm) AS max_height_cm
FROM (SELECT *, @wall(event_at)::DATE AS event_day FROM event_log_load WHERE status = 'ok') entry
LEFT JOIN (SELECT *, @wall(slot)::DATE AS slot_day FROM sources_aligned) aligned
    ON aligned.site_id = entry.site_id AND CASE WHEN whole_day THEN slot_day = event_day
        ELSE slot = time_bucket(INTERVAL 15 MINUTE, event_at + INTERVAL 450 SECOND) END
GROUP BY ALL
