-- with: extract_posts, extract_communities
WITH flat AS (
    SELECT source_file, community_name, url, 0 AS subscribers,
        len([kind FOR kind IN json_type(to_json(p), '$.*') IF kind = 'NULL']) AS null_cells
    FROM extract_posts p
    UNION ALL
    SELECT source_file, community_name, url, subscribers,
        len([kind FOR kind IN json_type(to_json(c), '$.*') IF kind = 'NULL'])
    FROM extract_communities c
), fates AS (
    SELECT source_file AS object_key, null_cells,
        CASE WHEN NOT regexp_matches(community_name, '[^\t-\r\x85\pZ]') THEN 'name'
            WHEN subscribers < 0 THEN 'subscribers'
            WHEN coalesce(url, '') = '' THEN 'url' ELSE 'kept' END AS fate
    FROM flat
)
SELECT object_key AS source_file, source, tag, fetch_date, len(views) AS input_views,
    count(fate) AS extracted, coalesce(sum(null_cells), 0)::BIGINT AS null_values,
    count(*) FILTER (fate = 'name') AS dropped_name,
    count(*) FILTER (fate = 'subscribers') AS dropped_subscribers,
    count(*) FILTER (fate = 'url') AS dropped_url,
    count(*) FILTER (fate = 'kept') AS output_rows,
    output_rows / nullif(input_views, 0) AS pass_rate
FROM classified_files ANTI JOIN file_faults USING (object_key) LEFT JOIN fates USING (object_key)
WHERE status = 'chosen' GROUP BY 1, 2, 3, 4, 5
