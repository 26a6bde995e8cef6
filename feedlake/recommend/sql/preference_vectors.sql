-- with: community_verdicts, community_directions
WITH elements AS (
    SELECT user_id, range, count(*) FILTER (rating = 1) AS likes,
        count(*) FILTER (rating = -1) AS dislikes, avg(vector[range]) FILTER (rating = 1) AS liked,
        avg(rating * vector[range]) AS signed
    FROM community_verdicts JOIN community_directions USING (community_name), range(1, 33)
    GROUP BY ALL
)
SELECT user_id, likes, dislikes, list(liked ORDER BY range) FILTER (likes > 0) AS liked_mean,
    list(signed ORDER BY range) AS signed_mean, sqrt(sum(liked * liked)) AS consistency
FROM elements GROUP BY ALL
