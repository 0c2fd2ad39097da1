-- The polls of each source, and the failures after its last success.
WITH polls AS (SELECT site_id, channel, run_at, bool_or(status = 'ok') AS ok FROM page_newest_readings GROUP BY ALL)
SELECT
    site_id, channel, count(*) AS polls, count(*) FILTER (NOT ok) AS failed_polls, last_ok_at,
    count(*) FILTER (last_ok_at IS NULL OR run_at > last_ok_at) AS failures_since
FROM (SELECT *, max(run_at) FILTER (ok) OVER (PARTITION BY site_id, channel) AS last_ok_at FROM polls)
GROUP BY site_id, channel, last_ok_at
