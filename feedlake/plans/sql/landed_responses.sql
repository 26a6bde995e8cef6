-- with: checked_responses
SELECT *, count(*) OVER (PARTITION BY object_key) - 1 AS replaced
FROM checked_responses SEMI JOIN feed_streams USING (source, tag)
WHERE succeeded
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY fetched_at DESC, response_id DESC) = 1
