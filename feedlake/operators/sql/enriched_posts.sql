-- with: publication_times
SELECT * EXCLUDE (published),
    if(coalesce(upvotes, 0) = 0 AND coalesce(downvotes, 0) = 0, 0.5,
        coalesce(upvotes, 0) / (coalesce(upvotes, 0) + coalesce(downvotes, 0))) AS engagement_ratio,
    coalesce(num_comments, 0) / greatest(score, 1) AS comment_density,
    CASE WHEN coalesce(url, '') = '' THEN 'text'
        WHEN regexp_matches(url, '\.(jpg|jpeg|png|gif|webp)$') THEN 'image'
        ELSE 'link' END AS content_type,
    coalesce(length(body), 0) AS body_length
FROM post_rows LEFT JOIN publication_times USING (published_date)
