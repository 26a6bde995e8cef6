-- with: merged_listings
SELECT source, source_file, pos, fetch_date, entity_key, ordinal, tag, run_id,
    arg_min(source_file, ordinal) OVER (PARTITION BY source, fetch_date, entity_key)
        AS gold_source_file,
    ordinal = 1 AS is_kept
FROM merged_listings
