-- with: flattenable_views
SELECT object_key AS source_file, pos, v ->> '$.community.name' AS community_name,
    coalesce(nullif(v ->> '$.community.title', ''), community_name) AS title,
    coalesce(v ->> '$.community.description', '') AS description,
    numbers['counts.subscribers'] AS subscribers,
    json_exists(v, '$.community.nsfw') AND (v ->> '$.community.nsfw')::BOOLEAN AS is_nsfw,
    coalesce(v ->> '$.community.actor_id', '') AS url,
    coalesce(v ->> '$.community.published', '') AS published_date, 'feed.example' AS instance,
    numbers['counts.posts'] AS posts_count, numbers['counts.comments'] AS comments_count,
    numbers['counts.users_active_week'] AS users_active_week, v ->> '$.community.icon' AS icon,
    v ->> '$.community.banner' AS banner, stream AS source
FROM flattenable_views WHERE kind = 'communities'
