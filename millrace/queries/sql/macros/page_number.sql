-- A number with a decimal comma.
CASE WHEN regexp_full_match($1, '-?\d+(,\d+)?') THEN try_cast(replace($1, ',', '.') AS DOUBLE) END
