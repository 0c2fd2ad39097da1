-- Flow over level at equal instants.
SELECT
    site_id, replace(flow.channel, '_q_m3s', '') AS station, measured_at,
    flow.reading AS q_m3s, water.reading AS w_cm, flow.reading / nullif(water.reading, 0) AS speed
FROM channel_series flow JOIN channel_series water USING (site_id, measured_at)
WHERE flow.channel LIKE '%m3s' AND water.channel = replace(flow.channel, '_q_m3s', '_w_cm')
