-- with: publication_times
SELECT * EXCLUDE (published), coalesce(length(description), 0) AS description_length,
    coalesce(users_active_week, 0) > 10 AS is_active_community
FROM community_rows LEFT JOIN publication_times USING (published_date)
