-- with: latest_posts
SELECT post_id, coalesce(title, '') AS title, community_name,
    coalesce(left(body, 200), '') AS snippet, coalesce(length(body) > 200, false) AS is_cut,
    CASE WHEN coalesce(url, '') = '' THEN 'text'
        WHEN regexp_matches(url, '\.(jpg|jpeg|png|gif|webp)$') THEN 'image'
        ELSE 'link' END AS content_type,
    if(content_type = 'image', url, NULL) AS thumbnail
FROM latest_posts
