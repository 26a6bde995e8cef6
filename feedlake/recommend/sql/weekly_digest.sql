-- with: latest_posts
WITH new_posts AS (
    SELECT date_trunc('week', first_seen)::DATE AS week_start, post_id, community_name,
        coalesce(title, '') AS title, coalesce(score, 0) AS score
    FROM latest_posts
), fans AS (
    SELECT user_id, community_name, week_start
    FROM community_ratings JOIN (SELECT DISTINCT week_start FROM new_posts)
        ON rated_at < week_start + 7 AND rating IN (1, -1)
    GROUP BY ALL HAVING first(rating ORDER BY rated_at DESC, rating) = 1
)
SELECT *, row_number() OVER (PARTITION BY user_id, week_start ORDER BY score DESC, post_id)::INTEGER
    AS place
FROM fans f JOIN new_posts p USING (community_name, week_start)
WHERE NOT EXISTS (
    FROM post_ratings r
    WHERE r.user_id = f.user_id AND r.post_id = p.post_id AND rating IN (1, -1)
        AND rated_at < p.week_start + 7)
QUALIFY place <= 5
