-- with: community_verdicts
SELECT user_id, count(*) FILTER (rating = 1) AS likes, count(*) FILTER (rating = -1) AS dislikes,
    count(rating) AS rated, greatest(30 - rated, 0) AS needed,
    CASE WHEN rated < 30 THEN 'none' WHEN rated < 50 THEN 'cold' ELSE 'warm' END AS mode,
    likes / nullif(rated, 0) AS like_share
FROM (SELECT DISTINCT user_id FROM community_ratings) LEFT JOIN community_verdicts USING (user_id)
GROUP BY user_id
