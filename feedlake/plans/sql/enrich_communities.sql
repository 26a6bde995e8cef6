-- with: enriched_communities
SELECT source_file, pos, community_name, created_date, description_length, is_active_community,
    age_hours
FROM enriched_communities
