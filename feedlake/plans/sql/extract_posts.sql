-- with: flattenable_views
SELECT object_key AS source_file, pos, numbers['post.id'] AS post_id,
    coalesce(v ->> '$.post.name', '') AS title, v ->> '$.post.body' AS body,
    v ->> '$.post.url' AS url, numbers['community.id'] AS community_id,
    coalesce(v ->> '$.community.name', '') AS community_name, numbers['creator.id'] AS creator_id,
    coalesce(v ->> '$.post.published', '') AS published_date, numbers['counts.score'] AS score,
    numbers['counts.comments'] AS num_comments, numbers['counts.upvotes'] AS upvotes,
    numbers['counts.downvotes'] AS downvotes, coalesce(v ->> '$.creator.name', '') AS creator_name,
    json_exists(v, '$.post.nsfw') AND (v ->> '$.post.nsfw')::BOOLEAN AS is_nsfw,
    json_exists(v, '$.post.featured_community')
        AND (v ->> '$.post.featured_community')::BOOLEAN AS featured_community,
    json_exists(v, '$.post.featured_local')
        AND (v ->> '$.post.featured_local')::BOOLEAN AS featured_local,
    stream AS source
FROM flattenable_views WHERE kind = 'posts'
