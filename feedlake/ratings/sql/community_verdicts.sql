FROM community_ratings WHERE rating IN (1, -1)
QUALIFY row_number() OVER (PARTITION BY user_id, community_name ORDER BY rated_at DESC, rating) = 1
