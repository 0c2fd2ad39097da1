-- An instant as local time without offset.
strftime(@wall($1), '%Y-%m-%dT%H:%M:%S')
