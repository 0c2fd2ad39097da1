-- A table of anchor_q, hours h and rain_index, with the band.
SELECT
    *, least(23.2, anchor_q * pow(0.961, h / 24) + 0.12 * rain_index) AS center_q,
    greatest(0.5, least(23.2, 0.3 * 0.12 * rain_index + anchor_q
        * CASE WHEN h <= 24 THEN 1 - 0.282 * h / 24 ELSE 0.718 - 0.144 * (least(h, 72) - 24) / 48 END)) AS low_q,
    least(23.7, 1.6 * 0.12 * rain_index + anchor_q
        * CASE WHEN h <= 24 THEN 1 + 0.419 * h / 24 ELSE 1.419 + 0.479 * (least(h, 72) - 24) / 48 END) AS high_q
FROM $1
