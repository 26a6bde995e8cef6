-- with: checked_responses
WITH attempts AS (
    SELECT *, row_number() OVER (
        PARTITION BY source, tag, page, run_id ORDER BY attempt, response_id) AS turn
    FROM checked_responses SEMI JOIN feed_streams USING (source, tag)
    QUALIFY turn <= 3
)
SELECT source, tag, page, run_id, arg_min(response_id, turn) FILTER (succeeded) AS response_id,
    coalesce(min(turn) FILTER (succeeded), max(turn))::INTEGER AS attempts,
    arg_min(body, turn) FILTER (succeeded) AS body
FROM attempts GROUP BY ALL
