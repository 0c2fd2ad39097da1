-- An instant as local time with offset.
@local_text($1) || '+0' || date_diff('hour', $1, @wall($1)) || ':00'
