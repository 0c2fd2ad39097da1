-- A straight line through the logarithms of flow and travel time.
WITH fits AS (
    SELECT
        site_id, up_gauge, count(*) AS hops, hops >= 3 AND max(up_q) - min(up_q) > 1e-9 AS fittable,
        exp(regr_intercept(ln(lag_h), ln(up_q / 10))) AS t10_h,
        CASE WHEN min(lag_h) = max(lag_h) THEN 0 ELSE -regr_slope(ln(lag_h), ln(up_q / 10)) END AS b
    FROM wave_hops
    WHERE down_gauge = up_gauge + 1 AND up_q > 0 AND lag_h > 0
    GROUP BY site_id, up_gauge)
SELECT site_id, up_gauge, hops, CASE WHEN fittable THEN t10_h END AS t10_h, CASE WHEN fittable THEN b END AS b
FROM fits
