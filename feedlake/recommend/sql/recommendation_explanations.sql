-- with: closeness_to_likes, rated_vectors
SELECT user_id, place, community_name, score,
    list(rated_name ORDER BY round(list_dot_product(vector, rated_vector), 9) DESC, rated_name)[:2]
        AS because,
    'Recommended because you liked ' || array_to_string(because, ' and ') AS explanation
FROM closeness_to_likes JOIN rated_vectors USING (user_id)
WHERE place <= 10 AND rating = 1 GROUP BY 1, 2, 3, 4
