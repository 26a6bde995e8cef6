-- with: merged_listings
WITH reached_rows AS (
    SELECT source, tag, count(*) AS listed, min(ordinal) = 1 AS supplies,
        count(*) OVER (PARTITION BY source, fetch_date, entity_key) = 1 AS is_alone
    FROM merged_listings GROUP BY source, fetch_date, entity_key, tag
), streams AS (
    SELECT source, tag, coalesce(sum(listed), 0)::BIGINT AS silver_rows, count(listed) AS reached,
        count(*) FILTER (supplies) AS supplied, count(*) FILTER (is_alone) AS sole
    FROM feed_streams LEFT JOIN reached_rows USING (source, tag) GROUP BY ALL
)
SELECT *, reached / nullif(sum(supplied) OVER (PARTITION BY source), 0) AS reach_share FROM streams
