-- The points of the chart script in each report page and each upload.
WITH documents AS (
    SELECT 'page' AS origin, page_id AS id, site_id, timezone('UTC', fetched_at) AS seen_at, html FROM wave_pages
    UNION
    SELECT 'upload', upload_id, site_id, timezone('UTC', uploaded_at), content FROM wave_uploads),
texts AS (
    SELECT
        * EXCLUDE (html),
        regexp_extract(html, 'labels:\s*(\[.*?\]),', 1) AS label_text,
        regexp_extract(html, 'label:\s*''Swell[^'']*'',\s*data:\s*(\[.*?\]),', 1) AS height_text,
        regexp_extract(html, 'label:\s*''Temperatur[^'']*'',\s*data:\s*(\[.*?\]),', 1) AS temperature_text
    FROM documents),
series AS (
    SELECT
        origin, id, site_id, seen_at, @json_items(label_text) AS labels, unnest(['height', 'temperature']) AS metric,
        unnest([@json_items(height_text), @json_items(temperature_text)]) AS items
    FROM texts
    WHERE len(@json_items(label_text)) = len(@json_items(height_text))),
entries AS (
    SELECT
        * EXCLUDE (labels, items), unnest(labels) ->> '$' AS label, unnest(items) AS item,
        generate_subscripts(labels, 1) - 1 AS pos, @wall(seen_at) AS seen
    FROM series
    WHERE len(labels) = len(items)),
dated AS (
    SELECT
        *, try_strptime(year(seen) || ' ' || label, '%Y %d.%m. %H:%M') AS this_year,
        CASE WHEN this_year > seen + INTERVAL 1 DAY
            THEN try_strptime((year(seen) - 1) || ' ' || label, '%Y %d.%m. %H:%M') ELSE this_year END AS shown
    FROM entries
    WHERE regexp_full_match(label, '\d\d\.\d\d\. ([01]\d|2[0-3]):[0-5]\d'))
SELECT
    origin, id, metric, pos::INTEGER AS pos, site_id, seen_at,
    @local(shown) AS measured_at, @json_number(item) AS reading
FROM dated
WHERE shown IS NOT NULL AND reading IS NOT NULL
