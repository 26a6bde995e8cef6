-- with: latest_posts
WITH cards AS (
    SELECT community_name, community_name || '@' || coalesce(instance, 'unknown') AS label,
        coalesce(description, '') AS description, coalesce(subscribers, 0) AS subscribers
    FROM community_snapshots WHERE regexp_matches(community_name, '[^\t-\r\x85\pZ]')
    QUALIFY row_number() OVER (
        PARTITION BY community_name ORDER BY fetched_at DESC, source_file DESC, pos DESC) = 1
), top_posts AS (
    SELECT community_name, post_id AS top_post_id, coalesce(title, '') AS top_post_title,
        coalesce(score, 0) AS top_post_score
    FROM latest_posts
    QUALIFY row_number() OVER (
        PARTITION BY community_name ORDER BY top_post_score DESC, post_id) = 1
)
FROM cards LEFT JOIN top_posts USING (community_name)
