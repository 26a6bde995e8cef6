-- with: all_listings
SELECT run_id, source, count(*) AS delivered_rows,
    count(DISTINCT (source_file, pos)) AS distinct_rows, count(DISTINCT source_file) AS files,
    count(DISTINCT entity_key) AS entities, list(DISTINCT tag ORDER BY tag) AS tags,
    min(fetched_at) AS first_fetched_at, max(loaded_at) AS last_loaded_at,
    count(DISTINCT source_file) FILTER (loaded_at > fetched_at + INTERVAL 1 HOUR) AS late_files
FROM all_listings GROUP BY ALL
