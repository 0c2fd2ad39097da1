-- The most frequent stamp of each row, rounded to the quarter-hour with halves to even.
WITH stamps AS (
    SELECT obs_id, time_text FROM observations UNPIVOT (time_text FOR time_column IN (COLUMNS('_time$')))),
instants AS (SELECT time_text, @stamp(time_text) AS instant FROM (SELECT DISTINCT time_text FROM stamps)),
winners AS (
    SELECT obs_id, instant, count(*) AS votes
    FROM stamps JOIN instants USING (time_text)
    WHERE instant IS NOT NULL
    GROUP BY obs_id, instant
    QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY count(*) DESC, instant) = 1),
chosen AS (
    SELECT *, coalesce(instant, started_at) AS moment, time_bucket(INTERVAL 30 MINUTE, moment) AS half_hour
    FROM run_starts LEFT JOIN winners USING (obs_id))
SELECT
    obs_id, site_id,
    half_hour + to_minutes(CASE WHEN moment <= half_hour + INTERVAL 450 SECOND THEN 0
        WHEN moment < half_hour + INTERVAL 1350 SECOND THEN 15 ELSE 30 END) AS slot,
    coalesce(votes, 0)::INTEGER AS votes,
    CASE WHEN instant IS NOT NULL THEN 'stamps' WHEN moment IS NOT NULL THEN 'collected_at' ELSE 'none' END AS basis
FROM chosen
