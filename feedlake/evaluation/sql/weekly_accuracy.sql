WITH users AS (
    SELECT variant, date_trunc('week', asked_at)::DATE AS week_start, count(*) AS n,
        count(*) FILTER (answer = predicted) AS hits
    FROM validation_trials WHERE answer IN (1, -1) GROUP BY 1, 2, user_id
), weeks AS (
    SELECT variant, week_start, sum(n)::BIGINT AS trials, sum(hits)::BIGINT AS correct, accuracy,
        accuracy - 1.96 / trials * sqrt(
            count(*) / nullif(count(*) - 1, 0) * round(sum((hits - accuracy * n) ^ 2), 9)
        ) AS at_least
    FROM (
        SELECT *, sum(hits) OVER week / sum(n) OVER week AS accuracy FROM users
        WINDOW week AS (PARTITION BY variant, week_start)
    )
    GROUP BY variant, week_start, accuracy
)
SELECT now.*, now.accuracy - before.accuracy AS change
FROM weeks now LEFT JOIN weeks before
    ON now.variant = before.variant AND now.week_start = before.week_start + 7
