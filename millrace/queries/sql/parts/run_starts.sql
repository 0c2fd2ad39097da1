-- The instant at which each observation row's run began.
SELECT obs_id, site_id, @utc_stamp(collected_at) AS started_at FROM observations
