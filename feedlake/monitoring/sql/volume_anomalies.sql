-- with: all_listings
WITH fetches AS (
    SELECT source, tag, fetched_at, count(DISTINCT (source_file, pos)) AS row_count
    FROM all_listings GROUP BY ALL
)
SELECT *, if(count(*) OVER recent >= 4, median(row_count) OVER recent, NULL) AS baseline,
    row_count / baseline AS ratio,
    CASE WHEN ratio IS NULL THEN 'unknown' WHEN ratio < 0.25 THEN 'low'
        WHEN ratio > 4 THEN 'high' ELSE 'normal' END AS verdict
FROM fetches
WINDOW recent AS (
    PARTITION BY source, tag ORDER BY fetched_at ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
