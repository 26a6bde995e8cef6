-- with: checked_responses
SELECT source, tag, fetched_at::DATE AS fetch_date, count(*) AS requests,
    count(*) FILTER (succeeded) AS successes,
    count(*) FILTER (status IS NULL) AS network_errors,
    count(*) FILTER (status = 429) AS rate_limited,
    count(*) FILTER (status NOT IN (200, 429)) AS http_errors,
    count(*) FILTER (status = 200 AND NOT succeeded) AS bad_bodies,
    count(*) FILTER (attempt > 1) AS retries,
    successes / requests AS success_rate, success_rate > 0.99 AS meets_target,
    list(elapsed_ms ORDER BY elapsed_ms)[ceil(0.95 * requests)::BIGINT] AS p95_ms
FROM checked_responses GROUP BY 1, 2, 3
