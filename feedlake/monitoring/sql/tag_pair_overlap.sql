-- with: merged_listings
WITH reached AS (
    SELECT DISTINCT stream_name, fetch_date, entity_key FROM merged_listings
), pairs AS (
    SELECT a.source, a.tag AS tag_a, b.tag AS tag_b,
        (SELECT count(*) FROM reached WHERE stream_name = a.stream_name) AS size_a,
        (SELECT count(*) FROM reached WHERE stream_name = b.stream_name) AS size_b,
        (SELECT count(*) FROM reached x JOIN reached y
            ON x.fetch_date = y.fetch_date AND x.entity_key IS NOT DISTINCT FROM y.entity_key
         WHERE x.stream_name = a.stream_name AND y.stream_name = b.stream_name) AS shared
    FROM feed_streams a JOIN feed_streams b
        ON a.source = b.source AND (a.gold_rank, a.tag) < (b.gold_rank, b.tag)
)
SELECT *, shared / nullif(size_a + size_b - shared, 0) AS jaccard FROM pairs
