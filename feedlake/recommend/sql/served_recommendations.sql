-- with: rating_progress, cold_start_recommendations, warm_start_recommendations
WITH personal AS (
    SELECT user_id, place, community_name, score, 'cold' AS mode FROM cold_start_recommendations
    UNION ALL SELECT user_id, place, community_name, score, 'warm' FROM warm_start_recommendations
), sizes AS (
    SELECT community_name, last(subscribers ORDER BY fetched_at, source_file, pos) AS subscribers
    FROM community_snapshots
    WHERE subscribers >= 0 AND regexp_matches(community_name, '[^\t-\r\x85\pZ]') GROUP BY ALL
)
FROM personal
UNION ALL BY NAME
SELECT user_id, community_name, 'none' AS mode,
    row_number() OVER (PARTITION BY user_id ORDER BY subscribers DESC, community_name)::INTEGER
        AS place
FROM (FROM (SELECT DISTINCT user_id FROM community_ratings ANTI JOIN personal USING (user_id)), sizes)
ANTI JOIN community_verdicts USING (user_id, community_name)
QUALIFY place <= 10
