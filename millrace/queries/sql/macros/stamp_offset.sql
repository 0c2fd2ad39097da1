-- The offset written in a stamp; null if it has none.
CASE
    WHEN regexp_matches($1, 'Z *$') THEN INTERVAL 0 MINUTE
    WHEN regexp_matches($1, ':\d[\d.]+[+-]\d\d:\d\d *$') THEN to_minutes(
        try_cast(trim($1, ' ')[-6:-4] AS INTEGER) * 60
        + try_cast(trim($1, ' ')[-6] || trim($1, ' ')[-2:] AS INTEGER))
END
