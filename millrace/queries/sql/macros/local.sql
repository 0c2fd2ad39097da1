-- The instant of a local time: summer time if that fits, else winter time, else the end of the skipped hour.
CASE
    WHEN timezone('Europe/Berlin', timezone('UTC', $1 - INTERVAL 2 HOUR)) = $1 THEN $1 - INTERVAL 2 HOUR
    WHEN timezone('Europe/Berlin', timezone('UTC', $1 - INTERVAL 1 HOUR)) = $1 THEN $1 - INTERVAL 1 HOUR
    ELSE date_trunc('hour', $1) - INTERVAL 1 HOUR
END
