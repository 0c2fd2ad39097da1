-- The residuals of the standard curve.
SELECT
    site_id, count(*) AS pairs,
    CASE WHEN min(canal_q) < max(canal_q) THEN 1 - sum(residual ** 2) / (var_pop(canal_q) * pairs) END AS r2,
    avg(abs(residual)) AS mae, avg(residual) AS bias, stddev_samp(residual) AS residual_sd
FROM (SELECT *, canal_q - @transfer(flow_q) AS residual FROM lagged_pairs)
GROUP BY site_id
