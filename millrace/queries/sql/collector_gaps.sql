-- The quarter-hours between consecutive slots.
SELECT
    site_id, slot + INTERVAL 15 MINUTE AS first_missing,
    lead(slot) OVER site - INTERVAL 15 MINUTE AS last_missing,
    date_diff('minute', slot, lead(slot) OVER site) // 15 - 1 AS missing_slots
FROM (SELECT DISTINCT site_id, slot FROM observation_slots WHERE slot IS NOT NULL)
WINDOW site AS (PARTITION BY site_id ORDER BY slot)
QUALIFY missing_slots > 0
