-- The correlation of canal and river at every lag.
WITH lags AS (
    SELECT
        canal.site_id, lag_minutes::INTEGER AS lag_minutes, count(*) AS pairs,
        CASE WHEN pairs >= 3 AND min(canal.canal_q) < max(canal.canal_q) AND min(river.flow_q) < max(river.flow_q)
            THEN corr(canal.canal_q, river.flow_q) END AS r
    FROM (SELECT *, unnest(range(0, 721, 15)) AS lag_minutes FROM sources_aligned WHERE canal_q IS NOT NULL) canal
    JOIN sources_aligned river ON river.site_id = canal.site_id AND river.slot = canal.slot - to_minutes(lag_minutes)
    WHERE river.flow_q IS NOT NULL
    GROUP BY canal.site_id, lag_minutes),
leaders AS (SELECT *, max(r) OVER (PARTITION BY site_id) - r <= 1e-9 AS leads FROM lags)
SELECT
    * EXCLUDE (leads),
    coalesce(lag_minutes = min(lag_minutes) FILTER (leads) OVER (PARTITION BY site_id), false) AS best
FROM leaders
