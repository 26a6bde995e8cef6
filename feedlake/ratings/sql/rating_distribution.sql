-- with: community_verdicts
SELECT category, week_start, count(*) FILTER (rating = 1) AS likes,
    count(*) FILTER (rating = -1) AS dislikes, count(DISTINCT user_id) AS users,
    likes / nullif(count(*), 0) AS like_share
FROM (
    SELECT user_id, rating, coalesce(category, 'unknown') AS category,
        date_trunc('week', rated_at)::DATE AS week_start
    FROM community_verdicts LEFT JOIN community_categories USING (community_name)
)
GROUP BY CUBE (category, week_start)
