-- with: latest_posts
WITH readings AS (
    FROM community_snapshots
    WHERE subscribers >= 0 AND regexp_matches(community_name, '[^\t-\r\x85\pZ]')
)
SELECT post_id, p.community_name, p.fetched_at AS seen_at, coalesce(p.score, 0) AS score,
    r.fetched_at AS reading_at, subscribers,
    1000 * coalesce(p.score, 0) / if(subscribers = 0, 1, subscribers) AS score_per_thousand
FROM latest_posts p
LEFT JOIN readings r ON r.community_name = p.community_name AND r.fetched_at <= p.fetched_at
QUALIFY row_number() OVER (
    PARTITION BY post_id ORDER BY r.fetched_at DESC, r.source_file DESC, r.pos DESC) = 1
