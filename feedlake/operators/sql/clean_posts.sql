-- with: enriched_posts
SELECT * REPLACE (
        coalesce(title, '') AS title, coalesce(creator_name, '') AS creator_name,
        coalesce(created_date, '') AS created_date, coalesce(score, 0) AS score,
        coalesce(num_comments, 0) AS num_comments, coalesce(upvotes, 0) AS upvotes,
        coalesce(downvotes, 0) AS downvotes, is_nsfw IS TRUE AS is_nsfw,
        featured_community IS TRUE AS featured_community, featured_local IS TRUE AS featured_local),
    '2026-02-14T00:00:00+00:00' AS processed_at
FROM enriched_posts WHERE regexp_matches(community_name, '[^\t-\r\x85\pZ]') AND url != ''
