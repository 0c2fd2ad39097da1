-- The last appended flow and level of each station.
SELECT
    site_id, channel, obs_id, reading, stamped_at AS measured_at,
    floor((epoch_us(now_at) - epoch_us(stamped_at)) / 6e7 + 0.5)::BIGINT AS age_minutes
FROM observation_cells LEFT JOIN site_now USING (site_id)
WHERE regexp_matches(channel, '^(gauge|tributary)') AND reading IS NOT NULL
QUALIFY obs_id = max(obs_id) OVER (PARTITION BY site_id, channel)
