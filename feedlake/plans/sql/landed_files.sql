-- with: landed_responses
SELECT object_key, source, tag, date_trunc('hour', fetched_at) AS fetch_hour, body AS content
FROM landed_responses
