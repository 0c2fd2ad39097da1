-- A JSON value if it is a number.
CASE WHEN json_type($1) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN try_cast($1 AS DOUBLE) END
