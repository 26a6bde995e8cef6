WITH latest AS (
    SELECT *, date_trunc(period_kind, fetched_at)::DATE AS period_start,
        coalesce(upvotes, 0) + coalesce(downvotes, 0) AS votes
    FROM post_snapshots, unnest(['week', 'month']) AS kinds(period_kind)
    WHERE post_id > 0 AND regexp_matches(community_name, '[^\t-\r\x85\pZ]')
    QUALIFY row_number() OVER (PARTITION BY period_kind, period_start, post_id
        ORDER BY fetched_at DESC, source_file DESC, pos DESC) = 1
)
SELECT period_kind, period_start, community_name, count(*) AS posts,
    count(DISTINCT creator_id) AS creators, sum(coalesce(score, 0))::BIGINT AS total_score,
    sum(coalesce(num_comments, 0))::BIGINT AS total_comments,
    avg(if(votes = 0, 0.5, coalesce(upvotes, 0) / votes)) AS mean_engagement,
    count(*) FILTER (coalesce(url, '') = '') AS text_posts,
    count(*) FILTER (regexp_matches(url, '\.(jpg|jpeg|png|gif|webp)$')) AS image_posts,
    first(post_id ORDER BY coalesce(score, 0) DESC, post_id) AS top_post_id
FROM latest GROUP BY period_kind, period_start, ROLLUP (community_name)
