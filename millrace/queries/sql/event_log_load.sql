-- The log's lines, split field by field.
WITH split AS (
    SELECT line_id, site_id, line_text, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw
    FROM log_lines
    WHERE trim(line_text, ' ') NOT IN ('', 'time,event,note')),
fields AS (
    SELECT
        line_id, site_id, len(raw) IN (2, 3) AND array_to_string(raw, ',') = line_text AS well_formed,
        list_transform(raw, lambda field: nullif(
            trim(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, ' '), '')) AS texts
    FROM split),
timed AS (SELECT *, @stamp(texts[1]) AS stamped_at, @date(texts[1])::TIMESTAMP AS midnight FROM fields)
SELECT
    line_id, site_id,
    CASE WHEN NOT well_formed THEN 'bad_fields' WHEN coalesce(stamped_at, midnight) IS NULL THEN 'bad_time'
        ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN coalesce(stamped_at, @local(midnight)) END AS event_at,
    CASE WHEN status = 'ok' THEN midnight IS NOT NULL END AS whole_day,
    CASE WHEN status = 'ok' THEN texts[2] END AS event,
    CASE WHEN status = 'ok' THEN texts[3] END AS note
FROM timed
