-- The means of the pairs in each bin of river flow.
SELECT
    site_id,
    len(list_filter([1, 3, 5, 7, 9, 11, 13, 16, 20, 25, 45, 85], lambda edge: edge <= flow_q))::INTEGER AS bin_no,
    count(*) AS pairs, avg(flow_q) AS knot_flow_q, avg(canal_q) AS knot_canal_q
FROM lagged_pairs
GROUP BY site_id, bin_no
