-- with: actions_in_sessions
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at,
    count(*) FILTER (item_kind = 'community') AS community_actions,
    count(*) FILTER (item_kind = 'post') AS post_actions, count(*) FILTER (rating = 1) AS likes,
    count(*) FILTER (rating = -1) AS dislikes, count(*) - likes - dislikes AS skips
FROM actions_in_sessions GROUP BY user_id, session_no
