-- with: latest_posts, rating_cards, unit_vectors
FROM (
    SELECT 'community' AS item_kind, community_name AS item_key, description AS input_text,
        if(embedded_at IS NULL, 'new', 'unusable') AS reason
    FROM rating_cards
    LEFT JOIN community_vectors USING (community_name) ANTI JOIN unit_vectors USING (community_name)
    UNION ALL
    SELECT 'post', post_id::VARCHAR, concat(title, chr(10), body),
        if(embedded_at IS NULL, 'new', 'unusable')
    FROM latest_posts LEFT JOIN post_vectors USING (post_id) ANTI JOIN unit_vectors USING (post_id)
)
WHERE regexp_matches(input_text, '[^\t-\r\x85\pZ]')
