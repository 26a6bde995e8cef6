SELECT 'community' AS item_kind, user_id, community_name AS item_key, rating, rated_at
FROM community_ratings
UNION
SELECT 'post', user_id, post_id::VARCHAR, rating, rated_at FROM post_ratings
