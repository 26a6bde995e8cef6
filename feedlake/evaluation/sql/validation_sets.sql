-- with: unrated_communities, preference_vectors
WITH scored AS (
    SELECT user_id, community_name, list_cosine_similarity(vector, signed_mean) AS score,
        row_number() OVER (
            PARTITION BY user_id ORDER BY round(score, 9) DESC, community_name)::INTEGER AS place
    FROM unrated_communities JOIN preference_vectors USING (user_id)
    WHERE list_dot_product(signed_mean, signed_mean) > 1e-24
)
SELECT *, 1 AS predicted FROM scored WHERE place <= 10
UNION ALL
SELECT user_id, community_name, score,
    row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9), community_name)::INTEGER AS n,
    -1
FROM scored WHERE place > 10 QUALIFY n <= 10
