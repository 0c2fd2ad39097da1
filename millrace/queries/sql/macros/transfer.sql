-- The standard curve from river flow to canal flow.
CASE
    WHEN $1 <= 0 THEN 2.5
    WHEN $1 <= 2 THEN 2.5 + 1.1 * $1 / 2
    WHEN $1 <= 4 THEN 3.6 + 1.7 * ($1 - 2) / 2
    WHEN $1 <= 6 THEN 5.3 + 2.3 * ($1 - 4) / 2
    WHEN $1 <= 8 THEN 7.6 + 3.7 * ($1 - 6) / 2
    WHEN $1 <= 10 THEN 11.3 + 3.1 * ($1 - 8) / 2
    WHEN $1 <= 12 THEN 14.4 + 1.8 * ($1 - 10) / 2
    WHEN $1 <= 14.5 THEN 16.2 + 3.2 * ($1 - 12) / 2.5
    WHEN $1 <= 18 THEN 19.4 + 2.3 * ($1 - 14.5) / 3.5
    WHEN $1 <= 22.5 THEN 21.7 + 1.4 * ($1 - 18) / 4.5
    WHEN $1 <= 35 THEN 23.1 + 0.1 * ($1 - 22.5) / 12.5
    WHEN $1 <= 65 THEN 23.2 - 0.2 * ($1 - 35) / 30
    WHEN $1 <= 130 THEN 23.0 - 0.4 * ($1 - 65) / 65
    WHEN $1 > 130 THEN 22.6
END
