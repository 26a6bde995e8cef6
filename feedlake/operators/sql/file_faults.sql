-- with: kept_views
WITH fields AS (
    SELECT kind, type, '$.' || unnest(paths) AS path FROM (VALUES
        ('posts', 'number', ['post.id', 'community.id', 'creator.id', 'counts.score',
            'counts.comments', 'counts.upvotes', 'counts.downvotes']),
        ('posts', 'flag', ['post.nsfw', 'post.featured_community', 'post.featured_local']),
        ('posts', 'text', ['post.name', 'post.body', 'post.url', 'post.published',
            'community.name', 'creator.name']),
        ('communities', 'number', ['counts.subscribers', 'counts.posts', 'counts.comments',
            'counts.users_active_week']),
        ('communities', 'flag', ['community.nsfw']),
        ('communities', 'text', ['community.name', 'community.title', 'community.description',
            'community.actor_id', 'community.published', 'community.icon', 'community.banner'])
    ) AS listed(kind, type, paths)
), faults AS (
    SELECT object_key, 1 AS turn, 'unreadable' AS reason
    FROM classified_files WHERE status = 'unreadable'
    UNION ALL
    SELECT object_key, 2, if(kind = 'unknown', 'unknown_kind', 'shape')
    FROM classified_files WHERE status = 'chosen' AND views IS NULL
    UNION ALL
    SELECT object_key, 3, 'shape' FROM raw_views
    WHERE json_type(v) IS DISTINCT FROM 'OBJECT'
        OR json_type(v, '$.community') NOT IN ('OBJECT', 'NULL')
        OR kind = 'posts' AND json_type(v, '$.post') NOT IN ('OBJECT', 'NULL')
    UNION ALL
    SELECT object_key, 3, 'shape' FROM kept_views
    WHERE json_type(v, '$.counts') != 'OBJECT'
        OR kind = 'posts' AND json_type(v, '$.creator') != 'OBJECT'
    UNION ALL
    SELECT object_key, 4, 'value' FROM kept_views JOIN fields USING (kind)
    WHERE json_type(v, path) != 'NULL' AND CASE type
        WHEN 'number' THEN try_cast(v ->> path AS BIGINT) IS NULL
        WHEN 'flag' THEN try_cast(v ->> path AS BOOLEAN) IS NULL
        ELSE json_type(v, path) IN ('OBJECT', 'ARRAY') END
    UNION ALL
    SELECT object_key, 5, 'date'
    FROM (SELECT *, v ->> if(kind = 'posts', '$.post.published', '$.community.published') AS text
          FROM kept_views)
    WHERE try_cast(text AS TIMESTAMP) IS NULL OR NOT regexp_matches(text, '^\d{4}-\d\d-\d\d')
)
SELECT object_key, arg_min(reason, turn) AS reason FROM faults GROUP BY ALL
