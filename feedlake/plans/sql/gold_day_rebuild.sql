-- with: gold_posts, merged_listings
SELECT fetch_date, post_id, score, source_file, sources,
    if(fetch_date IN (
        SELECT fetch_date FROM merged_listings WHERE source = 'posts' AND loaded_at >= '2026-02-02'
    ), 'rebuild', 'first') AS run_id
FROM gold_posts
