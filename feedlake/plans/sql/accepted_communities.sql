-- with: extract_communities
FROM extract_communities ANTI JOIN file_faults ON object_key = source_file
