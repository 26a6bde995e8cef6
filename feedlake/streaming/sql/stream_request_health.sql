-- with: checked_responses
SELECT source, tag, date_trunc('hour', fetched_at) AS hour, count(*) AS requests,
    count(*) FILTER (succeeded) AS successes, max(elapsed_ms) AS slowest_ms,
    successes / requests > 0.99 AS meets_target
FROM checked_responses GROUP BY 1, 2, 3
