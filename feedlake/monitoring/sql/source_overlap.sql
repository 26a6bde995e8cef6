-- with: merged_listings
WITH gold AS (
    SELECT source, fetch_date, entity_key, count(DISTINCT tag)::INTEGER AS tag_count
    FROM merged_listings GROUP BY ALL
)
SELECT *, entities / sum(entities) OVER whole AS share,
    sum(entities) OVER (whole ORDER BY tag_count DESC) / sum(entities) OVER whole AS share_at_least
FROM (SELECT source, fetch_date, tag_count, count(*) AS entities FROM gold GROUP BY ALL)
WINDOW whole AS (PARTITION BY source, fetch_date)
