-- with: extract_posts
FROM extract_posts ANTI JOIN file_faults ON object_key = source_file
