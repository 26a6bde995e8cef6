-- with: enriched_posts
SELECT source_file, pos, post_id, created_date, engagement_ratio, comment_density, content_type,
    body_length, age_hours
FROM enriched_posts
