-- The sessions that ended more than 15 minutes before the latest height of any site, by what came next.
WITH ended AS (
    SELECT *, (
        SELECT arg_min(reading, measured_at) FROM wave_block_spikes height
        WHERE height.site_id = session.site_id AND NOT spike
          AND measured_at > end_at AND measured_at <= end_at + INTERVAL 15 MINUTE) AS next_cm
    FROM surf_sessions session
    WHERE end_at + INTERVAL 15 MINUTE < (SELECT max(measured_at) FROM wave_block_spikes))
SELECT
    site_id, start_at, end_at, duration_minutes, peak_cm,
    CASE WHEN next_cm IS NULL THEN 'silent' WHEN next_cm < 57 THEN 'low' ELSE 'closing' END AS reason
FROM ended
