-- with: rating_actions
WITH paused AS (
    SELECT *, rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) AS pause
    FROM rating_actions
)
SELECT *, 1 + count(*) FILTER (pause > INTERVAL 30 MINUTES) OVER (
    PARTITION BY user_id ORDER BY rated_at) AS session_no
FROM paused
