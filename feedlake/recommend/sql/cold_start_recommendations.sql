-- with: unrated_communities, rated_vectors
WITH scored AS (
    SELECT user_id, community_name, max(list_dot_product(vector, rated_vector)) AS score
    FROM unrated_communities JOIN rated_vectors USING (user_id)
    WHERE rated < 50 AND rating = 1 GROUP BY ALL
)
SELECT *,
    row_number() OVER (
        PARTITION BY user_id ORDER BY round(score, 9) DESC, community_name)::INTEGER AS place
FROM scored QUALIFY place <= 10
