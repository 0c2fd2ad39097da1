-- The heights in each upload. Embedded arrays are followed through one level of nesting.
WITH clues AS (
    SELECT
        upload_id, site_id, timezone('UTC', uploaded_at) AS uploaded_at, content,
        upload_id IN (SELECT id FROM chart_points WHERE origin = 'upload' AND metric = 'height') AS has_chart,
        regexp_extract(content,
            '(?s)<script[^>]*\sid=["'']historical-swell-data["''][^>]*>\s*(\[.*?\])\s*</script>', 1) AS script,
        length(regexp_extract(left(content, strpos(content, '"percent"')), '(?s)^.*\[')) AS opening
    FROM wave_uploads),
formats AS (
    SELECT
        *,
        CASE WHEN regexp_matches(content, '^\s*\[') THEN 'json'
            WHEN script <> '' THEN 'script'
            WHEN has_chart THEN 'chart'
            WHEN opening > 0 THEN 'embedded' END AS file_format,
        CASE file_format WHEN 'json' THEN content WHEN 'script' THEN script WHEN 'embedded' THEN regexp_extract(
            content[opening:],
            '(?s)^\[(?:"(?:[^"\\]|\\.)*"|[^"\[\]]|\[(?:"(?:[^"\\]|\\.)*"|[^"\[\]])*\])*\]') END AS array_text
    FROM clues),
entries AS (
    SELECT
        upload_id, site_id, uploaded_at, file_format, generate_subscripts(items, 1) - 1 AS pos,
        unnest(items) ->> '$.time' AS time_text, unnest(items) -> '$.percent' AS height
    FROM (SELECT *, @json_items(array_text) AS items FROM formats))
SELECT
    upload_id, pos::INTEGER AS pos, site_id, uploaded_at, file_format,
    date_trunc('minute', @stamp(time_text) + INTERVAL 30 SECOND) AS measured_at, @json_number(height) AS reading
FROM entries
WHERE reading IS NOT NULL
UNION ALL
SELECT upload_id, pos, formats.site_id, uploaded_at, file_format, measured_at, reading
FROM formats JOIN chart_points ON origin = 'upload' AND id = upload_id AND metric = 'height'
WHERE file_format = 'chart'
