-- with: rating_progress, community_directions
SELECT user_id, rated, community_name, vector
FROM (FROM rating_progress, community_directions WHERE rated >= 30)
ANTI JOIN community_verdicts USING (user_id, community_name)
