-- with: clean_posts
SELECT fetched_at::DATE AS fetch_date, p.* EXCLUDE (tag, fetched_at, pos, run_id, loaded_at),
    list(stream_name) OVER listings AS sources
FROM clean_posts p JOIN feed_streams s ON s.source = 'posts' AND s.tag = p.tag
WINDOW listings AS (
    PARTITION BY fetched_at::DATE, post_id ORDER BY gold_rank, fetched_at, source_file, pos
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY row_number() OVER listings = 1
