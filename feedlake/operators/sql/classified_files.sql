WITH checked AS (
    SELECT *, regexp_replace(object_key, '/[^/]*$', '') AS folder,
        ends_with(object_key, '.json') AS is_candidate,
        CASE WHEN is_candidate AND json_valid(content) THEN content::JSON END AS document
    FROM bronze_files
)
SELECT object_key, folder, source, tag, fetch_hour::DATE AS fetch_date,
    CASE WHEN NOT is_candidate THEN 'ignored'
        WHEN document IS NULL THEN 'unreadable'
        WHEN object_key = min(object_key) FILTER (document IS NOT NULL) OVER (PARTITION BY folder)
        THEN 'chosen' ELSE 'surplus' END AS status,
    CASE WHEN json_exists(document, '$.posts') THEN 'posts'
        WHEN json_exists(document, '$.communities') THEN 'communities'
        WHEN document IS NOT NULL THEN 'unknown' END AS kind,
    CASE WHEN json_type(document, '$.' || kind) = 'ARRAY'
        THEN json_extract(json_extract(document, '$.' || kind), '$[*]') END AS views
FROM checked
