-- with: scheduled_tasks
SELECT response_id || '/data.json' AS object_key, source, tag, NULL::TIMESTAMP AS fetch_hour,
    body AS content
FROM scheduled_tasks WHERE response_id IS NOT NULL
