-- with: post_rows = accepted_posts, community_rows = accepted_communities
-- with: clean_posts, clean_communities
WITH silver AS (
    SELECT 'posts' AS listed, post_id::VARCHAR AS entity_key, title, url, created_date,
        score AS popularity, source_file, pos
    FROM clean_posts
    UNION ALL
    SELECT 'communities', community_name, title, url, created_date, subscribers, source_file, pos
    FROM clean_communities
)
SELECT source, fetch_hour::DATE AS fetch_date, entity_key,
    first(COLUMNS(['title', 'url', 'created_date', 'popularity', 'source_file'])
        ORDER BY gold_rank, source_file, pos),
    list(source || '_' || tag ORDER BY gold_rank, source_file, pos) AS sources
FROM silver
JOIN bronze_files ON object_key = source_file AND source = listed
JOIN feed_streams USING (source, tag)
GROUP BY ALL
