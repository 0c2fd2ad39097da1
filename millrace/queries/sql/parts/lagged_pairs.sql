-- The canal beside the river of 4.5 hours earlier.
SELECT canal.site_id, river.flow_q, canal.canal_q
FROM sources_aligned canal
JOIN sources_aligned river ON river.site_id = canal.site_id AND river.slot = canal.slot - INTERVAL 270 MINUTE
WHERE canal.canal_q IS NOT NULL AND river.flow_q IS NOT NULL
