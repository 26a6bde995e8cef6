-- with: post_rows
SELECT r.*, count(tag) AS sightings,
    coalesce(list(DISTINCT tag ORDER BY tag) FILTER (tag IS NOT NULL), []) AS tags,
    max(fetched_at) AS last_seen
FROM (SELECT DISTINCT * FROM post_ratings WHERE rating IN (1, -1)) r
LEFT JOIN post_rows p ON p.post_id = r.post_id AND p.post_id > 0
    AND fetched_at BETWEEN rated_at - INTERVAL 24 HOURS AND rated_at
GROUP BY ALL
