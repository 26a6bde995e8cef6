-- with: unrated_communities, preference_vectors
SELECT user_id, community_name, vector, rated, consistency,
    list_dot_product(vector, liked_mean) / consistency AS score,
    row_number() OVER (
        PARTITION BY user_id ORDER BY round(score, 9) DESC, community_name)::INTEGER AS place
FROM unrated_communities JOIN preference_vectors USING (user_id) WHERE consistency > 1e-12
