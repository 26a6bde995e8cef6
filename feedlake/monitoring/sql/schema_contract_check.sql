WITH required AS (
    SELECT kind || '_snapshots' AS table_name, kind, expected_type, unnest(names) AS column_name
    FROM (VALUES
        ('post', 'bigint', ['post_id', 'community_id', 'creator_id', 'score', 'num_comments']),
        ('post', 'string',
            ['title', 'body', 'url', 'community_name', 'created_date', 'processed_at']),
        ('post', 'array<string>', ['sources']),
        ('community', 'bigint', ['subscribers']),
        ('community', 'boolean', ['is_nsfw']),
        ('community', 'string',
            ['community_name', 'title', 'description', 'url', 'created_date', 'processed_at']),
        ('community', 'array<string>', ['sources'])
    ) AS listed(kind, expected_type, names)
), stored AS (
    UNPIVOT (
        SELECT 'post' AS kind, {type: typeof(min(COLUMNS(*))), n: count(*) - count(COLUMNS(*))}
        FROM post_snapshots
        UNION ALL BY NAME
        SELECT 'community' AS kind, {type: typeof(min(COLUMNS(*))), n: count(*) - count(COLUMNS(*))}
        FROM community_snapshots
    ) ON COLUMNS(* EXCLUDE kind) INTO NAME column_name VALUE facts
)
SELECT table_name, layer, column_name, kind, expected_type,
    replace(lower(facts.type), 'varchar', 'string') AS actual_type,
    CASE WHEN actual_type IS NULL THEN 'missing'
        WHEN actual_type = expected_type THEN 'ok' ELSE 'wrong_type' END AS verdict,
    facts.n AS null_rows
FROM required LEFT JOIN stored USING (kind, column_name), unnest(['silver', 'gold']) AS l(layer)
WHERE layer = 'gold' OR column_name != 'sources'
