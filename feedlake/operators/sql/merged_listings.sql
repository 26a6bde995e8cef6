-- with: all_listings
SELECT *, row_number() OVER (
    PARTITION BY source, fetch_date, entity_key
    ORDER BY gold_rank, fetched_at, source_file, pos)::INTEGER AS ordinal
FROM (SELECT DISTINCT * FROM all_listings) JOIN feed_streams USING (source, tag)
WHERE regexp_matches(community_name, '[^\t-\r\x85\pZ]') AND url != ''
    AND coalesce(subscribers, 0) >= 0
