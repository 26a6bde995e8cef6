-- with: classified_files
WITH days AS (
    SELECT source, tag, fetch_date, count(*) AS files,
        coalesce(sum(strlen(content)), 0)::BIGINT AS landed_bytes,
        coalesce(sum(strlen(content)) FILTER (status != 'chosen'), 0)::BIGINT AS unused_bytes
    FROM classified_files JOIN bronze_files USING (object_key, source, tag) GROUP BY ALL
)
SELECT *, sum(landed_bytes) OVER (PARTITION BY source, tag ORDER BY fetch_date)::BIGINT
    AS stored_bytes
FROM days
