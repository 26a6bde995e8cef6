-- with: community_directions
SELECT a.community_name, b.community_name AS other_name,
    list_dot_product(a.vector, b.vector) AS score,
    row_number() OVER (
        PARTITION BY a.community_name ORDER BY round(score, 9) DESC, other_name)::INTEGER AS place
FROM community_directions a JOIN community_directions b ON a.community_name != b.community_name
QUALIFY place <= 10
