-- The sessions in the clean heights.
WITH clean AS (SELECT * FROM wave_block_spikes WHERE NOT spike)
SELECT * FROM @sessions(clean)
