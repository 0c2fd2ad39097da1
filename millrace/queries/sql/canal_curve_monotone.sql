-- Isotonic regression: the greatest over all starts of the least mean over all ends.
WITH means AS (
    SELECT
        site_id, low.bin_no AS first_bin, high.bin_no AS last_bin,
        sum(part.pairs * part.knot_canal_q) / sum(part.pairs) AS mean
    FROM canal_curve_knots low JOIN canal_curve_knots high USING (site_id) JOIN canal_curve_knots part USING (site_id)
    WHERE part.bin_no BETWEEN low.bin_no AND high.bin_no
    GROUP BY ALL),
least_means AS (
    SELECT site_id, bin_no, knot_flow_q, first_bin, min(mean) AS mean
    FROM canal_curve_knots JOIN means USING (site_id)
    WHERE bin_no BETWEEN first_bin AND last_bin
    GROUP BY ALL)
SELECT site_id, bin_no, knot_flow_q, max(mean) AS fitted_q, max(max(mean)) OVER (PARTITION BY site_id) AS capacity_q
FROM least_means
GROUP BY site_id, bin_no, knot_flow_q
