-- with: checked_responses
WITH compared AS (
    SELECT *, coalesce(body = lag(body) OVER (
        PARTITION BY source, tag, page ORDER BY fetched_at, response_id), false) AS skipped
    FROM checked_responses WHERE succeeded
)
SELECT response_id, source, tag, page, sha256(body) AS content_sha256, skipped,
    last_value(if(skipped, NULL, response_id) IGNORE NULLS) OVER (
        PARTITION BY source, tag, page ORDER BY fetched_at, response_id) AS stored_response_id,
    if(skipped, strlen(body), 0) AS bytes_saved
FROM compared
