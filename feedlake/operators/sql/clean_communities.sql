-- with: enriched_communities
SELECT * REPLACE (
        coalesce(title, '') AS title, coalesce(description, '') AS description,
        coalesce(created_date, '') AS created_date, coalesce(instance, 'unknown') AS instance,
        coalesce(subscribers, 0) AS subscribers, coalesce(posts_count, 0) AS posts_count,
        coalesce(comments_count, 0) AS comments_count,
        coalesce(users_active_week, 0) AS users_active_week, is_nsfw IS TRUE AS is_nsfw),
    '2026-02-14T00:00:00+00:00' AS processed_at
FROM enriched_communities
WHERE regexp_matches(community_name, '[^\t-\r\x85\pZ]') AND url != ''
    AND coalesce(subscribers, 0) >= 0
