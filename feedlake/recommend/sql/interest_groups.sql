-- with: co_liked_communities
WITH RECURSIVE mutual AS (
    SELECT community_name AS a, other_name AS b FROM co_liked_communities WHERE place <= 3
    INTERSECT
    SELECT other_name, community_name FROM co_liked_communities WHERE place <= 3
), reach(community_name, member) AS (
    SELECT DISTINCT community_name, community_name FROM community_verdicts WHERE rating = 1
    UNION
    SELECT community_name, b FROM reach JOIN mutual ON a = member
)
SELECT community_name, min(member) AS group_name, count(*) AS group_size,
    (SELECT count(*) FROM mutual WHERE a = community_name)::INTEGER AS links
FROM reach GROUP BY community_name
