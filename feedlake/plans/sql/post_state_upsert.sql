-- with: latest_posts
SELECT post_id, title, url, community_name, score, num_comments, source_file, first_seen,
    fetched_at AS last_seen, sightings, peak_score
FROM latest_posts
