-- with: community_directions
WITH members AS (
    FROM (SELECT DISTINCT session_id, community_name FROM validation_trials
          WHERE predicted = 1 AND community_name IS NOT NULL)
    LEFT JOIN community_categories USING (community_name)
    LEFT JOIN community_directions USING (community_name)
), pairs AS (
    SELECT session_id, avg((a.category != b.category)::INTEGER) AS category_diversity,
        avg(1 - list_dot_product(a.vector, b.vector)) AS vector_diversity
    FROM members a JOIN members b USING (session_id)
    WHERE a.community_name < b.community_name GROUP BY ALL
)
SELECT *, coalesce(category_diversity > 0.7, false) AS meets_target
FROM (SELECT session_id, count(*) AS listed, count(category) AS labelled FROM members GROUP BY ALL)
LEFT JOIN pairs USING (session_id)
