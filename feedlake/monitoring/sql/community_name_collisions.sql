WITH named AS (
    SELECT *, count(DISTINCT url) OVER (PARTITION BY community_name, fetched_at::DATE) AS day_urls
    FROM community_snapshots WHERE regexp_matches(community_name, '[^\t-\r\x85\pZ]') AND url != ''
)
SELECT community_name, count(DISTINCT url) AS url_count, list(DISTINCT url ORDER BY url) AS urls,
    count(DISTINCT fetched_at::DATE) FILTER (day_urls > 1) AS days_folded,
    first(url ORDER BY coalesce(subscribers, 0) DESC, url) AS largest_url
FROM named GROUP BY ALL HAVING url_count > 1
