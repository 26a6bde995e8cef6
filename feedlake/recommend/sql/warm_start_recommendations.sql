-- with: closeness_to_likes
SELECT user_id, place, community_name, score FROM closeness_to_likes
WHERE rated >= 50 AND place <= 10
