WITH runs AS (
    SELECT source, tag, min(fetched_at)::DATE AS fetch_date,
        date_sub('millisecond', min(fetched_at), max(fetched_at + to_milliseconds(elapsed_ms)))
            AS ms
    FROM api_responses GROUP BY source, tag, run_id
), days AS (
    SELECT source, tag, fetch_date, count(*) AS runs, sum(ms)::BIGINT AS total_ms,
        max(ms) AS max_ms, avg(ms) AS mean_ms
    FROM runs GROUP BY ALL
)
SELECT *, sum(total_ms) OVER earlier / sum(runs) OVER earlier AS trailing_ms,
    coalesce(mean_ms > 1.5 * trailing_ms, false) AS is_slow
FROM days
WINDOW earlier AS (
    PARTITION BY source, tag ORDER BY fetch_date
    RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
