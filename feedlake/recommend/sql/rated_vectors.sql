-- with: community_verdicts, community_directions
SELECT user_id, rating, community_name AS rated_name, vector AS rated_vector
FROM community_verdicts JOIN community_directions USING (community_name)
