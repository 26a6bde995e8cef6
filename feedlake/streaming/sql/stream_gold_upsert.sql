-- with: gold_posts
SELECT fetch_date, post_id, title, url, score, source_file, sources FROM gold_posts
