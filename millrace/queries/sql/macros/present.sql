-- A number, or null if it is NaN or infinite.
CASE WHEN isfinite($1) THEN $1 END
