-- A walk that uses up a site's peaks one by one: the chain's next peak if it has one, else a new start.
WITH RECURSIVE walk AS (
    SELECT site_id, 1 AS chain, peaks[1] AS peak, peaks[2:] AS unused
    FROM (
        SELECT site_id, list(struct_pack(gauge, peak_at, peak_q) ORDER BY gauge, peak_at) AS peaks
        FROM flood_events GROUP BY site_id)
    UNION ALL
    SELECT
        site_id, chain + (successor IS NULL)::INTEGER, coalesce(successor, unused[1]),
        list_filter(unused, lambda other: other <> coalesce(successor, unused[1]))
    FROM (
        SELECT *, list_filter(unused, lambda other: other.gauge > peak.gauge
            AND other.peak_at BETWEEN peak.peak_at AND peak.peak_at + INTERVAL 30 HOUR)[1] AS successor
        FROM walk WHERE len(unused) > 0)),
chains AS (SELECT site_id, chain, unnest(peak) FROM walk QUALIFY count(*) OVER (PARTITION BY site_id, chain) > 1)
SELECT
    site_id, dense_rank() OVER (PARTITION BY site_id ORDER BY chain) AS wave, gauge, peak_at, peak_q,
    epoch(peak_at - lag(peak_at) OVER (PARTITION BY site_id, chain ORDER BY gauge)) / 3600 AS lag_h,
    coalesce(lag_h > 15, false) AS suspicious
FROM chains
