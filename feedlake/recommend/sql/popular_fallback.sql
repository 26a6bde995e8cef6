-- with: rating_progress
WITH sizes AS (
    SELECT community_name, last(subscribers ORDER BY fetched_at, source_file, pos) AS subscribers
    FROM community_snapshots
    WHERE subscribers >= 0 AND regexp_matches(community_name, '[^\t-\r\x85\pZ]') GROUP BY ALL
)
SELECT user_id, community_name, subscribers,
    row_number() OVER (PARTITION BY user_id ORDER BY subscribers DESC, community_name)::INTEGER
        AS place
FROM (FROM rating_progress, sizes WHERE rated < 30)
ANTI JOIN community_verdicts USING (user_id, community_name)
QUALIFY place <= 10
