-- with: closeness_to_likes, rated_vectors
WITH scored AS (
    SELECT user_id, community_name, score AS attraction,
        greatest(max(list_dot_product(vector, rated_vector)) FILTER (rating = -1), 0) AS repulsion
    FROM closeness_to_likes JOIN rated_vectors USING (user_id) GROUP BY 1, 2, 3
)
SELECT *, attraction - 0.5 * repulsion AS score,
    row_number() OVER (
        PARTITION BY user_id ORDER BY round(score, 9) DESC, community_name)::INTEGER AS place
FROM scored QUALIFY place <= 10
