-- with: closeness_to_likes
WITH offers AS (
    SELECT user_id, community_name, score, place AS merit, coalesce(category, 'unknown') AS category
    FROM closeness_to_likes LEFT JOIN community_categories USING (community_name)
), close_picks AS (
    FROM (FROM offers
          QUALIFY row_number() OVER (PARTITION BY user_id, category ORDER BY merit) <= 2)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY merit) <= 8
), adjacent_picks AS (
    FROM offers
    ANTI JOIN close_picks USING (user_id, community_name)
    ANTI JOIN (
        FROM community_verdicts JOIN community_categories USING (community_name) WHERE rating = 1
    ) USING (user_id, category)
    WHERE category != 'unknown'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY merit) <= 2
)
SELECT * EXCLUDE (merit),
    row_number() OVER (PARTITION BY user_id ORDER BY pick = 'adjacent', merit)::INTEGER AS place
FROM (SELECT *, 'close' AS pick FROM close_picks UNION ALL SELECT *, 'adjacent' FROM adjacent_picks)
