-- The date and time written in a stamp, without its offset; null if the stamp is invalid.
CASE WHEN regexp_full_match($1,
    ' *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))? *')
    AND NOT starts_with(trim($1, ' '), '0000')
THEN try_cast(
    left(trim($1, ' '), 16) || coalesce(nullif(regexp_extract(trim($1, ' '), '^.{16}(:[\d.]+)', 1), ''), ':00')
    AS TIMESTAMP)
END
