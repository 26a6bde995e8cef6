-- with: merged_listings
WITH days AS (
    SELECT source, fetch_date, count(*) AS combined_rows,
        count(*) FILTER (ordinal = 1) AS unique_rows,
        count(*) FILTER (ordinal > 1) AS duplicates_merged
    FROM merged_listings GROUP BY ALL
), found AS (
    SELECT source, fetch_date, tag, count(*) AS n FROM merged_listings GROUP BY ALL
)
SELECT days.*, list(tag ORDER BY gold_rank, tag) FILTER (n > 0) AS tags_found,
    list(n ORDER BY gold_rank, tag) FILTER (n > 0) AS tag_rows,
    coalesce(list(tag ORDER BY gold_rank, tag) FILTER (n IS NULL), []) AS tags_missing
FROM days JOIN feed_streams USING (source) LEFT JOIN found USING (source, fetch_date, tag)
GROUP BY ALL
