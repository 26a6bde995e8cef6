-- with: landed_responses
SELECT object_key, source, tag, response_id, run_id, replaced, strlen(body) AS content_bytes,
    sha256(body) AS content_sha256
FROM landed_responses
