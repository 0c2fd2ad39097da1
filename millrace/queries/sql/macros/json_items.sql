-- The entries of a text that is a JSON array.
try(CASE WHEN json_type($1) = 'ARRAY' THEN json_extract($1, '$[*]') END)
