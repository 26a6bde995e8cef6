-- with: unrated_communities, post_verdicts, latest_posts
WITH signals AS (
    SELECT user_id, rating, vector FROM community_verdicts JOIN unit_vectors USING (community_name)
    UNION ALL
    SELECT user_id, 2 * rating, vector FROM post_verdicts JOIN unit_vectors USING (post_id)
), tastes AS (
    SELECT user_id, list(x ORDER BY range) AS taste
    FROM (SELECT user_id, range, sum(rating * vector[range]) AS x
          FROM signals, range(1, 33) GROUP BY ALL)
    GROUP BY ALL HAVING sum(x * x) > 1e-24
), boosts AS (
    SELECT user_id, community_name, count(*) AS n
    FROM post_verdicts JOIN latest_posts USING (post_id) WHERE rating = 1 GROUP BY ALL
)
SELECT user_id, community_name, coalesce(n, 0) AS liked_posts,
    list_cosine_similarity(vector, taste) + 0.1 * liked_posts / (liked_posts + 1) AS score,
    row_number() OVER (
        PARTITION BY user_id ORDER BY round(score, 9) DESC, community_name)::INTEGER AS place
FROM unrated_communities JOIN tastes USING (user_id)
LEFT JOIN boosts USING (user_id, community_name)
QUALIFY place <= 10
