-- For a table of named series, the value nearest to each quarter-hour within eight minutes.
SELECT site_id, series, slot, reading
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, measured_at) + to_minutes(unnest([0, 15])) AS slot FROM $1)
WHERE abs(epoch_us(slot) - epoch_us(measured_at)) <= 480000000
QUALIFY row_number() OVER (
    PARTITION BY site_id, series, slot ORDER BY abs(epoch_us(slot) - epoch_us(measured_at)), measured_at DESC) = 1
