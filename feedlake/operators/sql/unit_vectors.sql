SELECT community_name, post_id, [x / size FOR x IN raw] AS vector
FROM (
    SELECT *, embedding::DOUBLE[] AS raw, sqrt(list_sum([x * x FOR x IN raw])) AS size
    FROM (FROM community_vectors UNION ALL BY NAME FROM post_vectors)
)
WHERE len(raw) = 32 AND list_count(raw) = 32 AND isfinite(size) AND size > 0
