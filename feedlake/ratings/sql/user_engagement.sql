-- with: actions_in_sessions
WITH users AS (
    SELECT min(rated_at) AS joined_at, max(rated_at) AS last_at, max(session_no) AS sessions,
        count(DISTINCT (item_kind, item_key)) FILTER (session_no = 1 AND rating IN (1, -1)) AS items
    FROM actions_in_sessions GROUP BY user_id
)
SELECT date_trunc('week', joined_at)::DATE AS cohort_week, count(*) AS users,
    count(*) FILTER (items > 30) AS strong_starters, count(*) FILTER (sessions > 4) AS returners,
    count(*) FILTER (last_at >= joined_at + INTERVAL 168 HOURS) AS retained,
    avg(sessions) AS mean_sessions
FROM users GROUP BY ALL
