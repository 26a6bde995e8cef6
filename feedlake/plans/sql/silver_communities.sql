-- with: community_rows = accepted_communities, clean_communities
FROM clean_communities
