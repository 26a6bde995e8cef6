-- with: raw_views
WITH objects AS (
    SELECT kind, fetch_date, v, count(*) OVER (PARTITION BY kind, fetch_date) AS all_views
    FROM raw_views WHERE json_type(v) = 'OBJECT'
), fields AS (
    SELECT *, part || '.' || unnest(json_keys(v, '$.' || part)) AS path
    FROM objects, unnest(['post', 'community', 'creator', 'counts']) AS parts(part)
), counted AS (
    SELECT kind, fetch_date, path,
        CASE WHEN json_type(v, '$.' || path) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE replace(lower(json_type(v, '$.' || path)), 'varchar', 'string') END AS json_type,
        count(*) AS views, count(*) / min(all_views) AS share
    FROM fields GROUP BY ALL
)
SELECT *, min(fetch_date) OVER (PARTITION BY kind, path, json_type) AS first_date FROM counted
