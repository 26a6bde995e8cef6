-- with: post_rows
SELECT time_bucket(INTERVAL 6 HOURS, fetched_at) - to_hours(6 * range) AS window_start,
    community_name, count(*) AS sightings, count(DISTINCT post_id) AS posts, max(score) AS top_score
FROM post_rows, range(4)
WHERE loaded_at <= fetched_at + INTERVAL 24 HOURS AND post_id > 0
    AND regexp_matches(community_name, '[^\t-\r\x85\pZ]')
GROUP BY ALL
