-- The distinct pages whose channel is in the catalogue.
SELECT DISTINCT page_id, site_id, timezone('UTC', run_at) AS run_at, channel, history_days, scale
FROM gauge_pages JOIN channels USING (channel)
