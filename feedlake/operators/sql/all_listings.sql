SELECT source, fetched_at::DATE AS fetch_date, entity_key, community_name, url, subscribers, tag,
    fetched_at, source_file, pos, run_id, loaded_at
FROM (
    SELECT 'posts' AS source, post_id::VARCHAR AS entity_key, * FROM post_snapshots
    UNION ALL BY NAME
    SELECT 'communities' AS source, community_name AS entity_key, * FROM community_snapshots
)
