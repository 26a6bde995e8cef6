-- with: community_verdicts
WITH likes AS (
    SELECT *, count(*) OVER (PARTITION BY community_name) AS fans
    FROM community_verdicts WHERE rating = 1
), pairs AS (
    SELECT a.community_name, b.community_name AS other_name, count(*) AS shared_fans,
        count(*) / sqrt(min(a.fans * b.fans)) AS score
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.community_name != b.community_name
    GROUP BY ALL HAVING shared_fans >= 2
)
SELECT *, row_number() OVER (
    PARTITION BY community_name ORDER BY round(score, 9) DESC, other_name)::INTEGER AS place
FROM pairs QUALIFY place <= 10
