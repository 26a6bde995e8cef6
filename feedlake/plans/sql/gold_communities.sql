-- with: clean_communities
SELECT fetched_at::DATE AS fetch_date, c.* EXCLUDE (tag, fetched_at, pos, run_id, loaded_at),
    list(stream_name) OVER listings AS sources
FROM clean_communities c JOIN feed_streams s ON s.source = 'communities' AND s.tag = c.tag
WINDOW listings AS (
    PARTITION BY fetched_at::DATE, community_name ORDER BY gold_rank, fetched_at, source_file, pos
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY row_number() OVER listings = 1
