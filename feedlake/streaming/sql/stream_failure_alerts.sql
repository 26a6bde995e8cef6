-- with: checked_responses
WITH streaks AS (
    SELECT *, count(*) FILTER (succeeded) OVER (
        PARTITION BY source, tag, page ORDER BY fetched_at DESC, response_id DESC) AS streak
    FROM checked_responses
)
SELECT first(response_id ORDER BY fetched_at, response_id) AS first_response_id, source, tag, page,
    min(fetched_at) AS started_at, list(fetched_at ORDER BY fetched_at)[3] AS alerted_at,
    count(*) FILTER (NOT succeeded) AS failures, max(fetched_at) FILTER (succeeded) AS recovered_at
FROM streaks GROUP BY source, tag, page, streak HAVING failures >= 3
