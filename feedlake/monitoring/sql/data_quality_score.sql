-- with: enriched_posts, enriched_communities
WITH checked AS (
    SELECT *, regexp_matches(community_name, '[^\t-\r\x85\pZ]') IS NOT TRUE AS no_name,
        if(source = 'posts', coalesce(post_id, 0) <= 0, no_name) AS no_key,
        no_name OR source = 'communities'
            AND (coalesce(subscribers, 0) < 0 OR coalesce(url, '') = '') AS breaks
    FROM (SELECT 'posts' AS source, * FROM enriched_posts
          UNION ALL BY NAME SELECT 'communities' AS source, * FROM enriched_communities)
)
SELECT source, tag, fetched_at::DATE AS fetch_date, count(*) AS total_rows,
    count(*) FILTER (no_key) AS without_key, count(*) - count(created_date) AS without_date,
    count(*) FILTER (breaks) AS breaking_rules,
    count(created_date) FILTER (NOT no_key AND NOT breaks) / total_rows AS quality_score,
    quality_score > 0.95 AS meets_target
FROM checked GROUP BY 1, 2, 3
