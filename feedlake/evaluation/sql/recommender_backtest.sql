-- with: community_verdicts, community_directions
WITH split AS (
    SELECT *, count(*) OVER own - 10 AS known,
        row_number() OVER (own ORDER BY rated_at, community_name) > known AS is_held_out
    FROM community_verdicts LEFT JOIN community_directions USING (community_name)
    WINDOW own AS (PARTITION BY user_id)
), held_out AS (
    SELECT *, (
        SELECT sum(k.rating * list_dot_product(k.vector, t.vector)) FROM split k
        WHERE k.user_id = t.user_id AND NOT k.is_held_out) AS pull
    FROM split t WHERE is_held_out AND known >= 30
), tests AS (
    SELECT *, CASE WHEN round(pull, 9) > 0 THEN 1 WHEN vector IS NOT NULL THEN -1 END AS predicted
    FROM held_out
)
SELECT user_id, if(known < 50, 'cold', 'warm') AS mode, count(predicted) AS tested,
    count(*) FILTER (predicted = 1) AS predicted_likes,
    count(*) FILTER (predicted = rating) AS correct, correct / nullif(tested, 0) AS accuracy
FROM tests GROUP BY 1, 2
