WITH pages AS (
    SELECT source, tag, page, max(fetched_at) FILTER (status = 200) AS last_success
    FROM (FROM api_responses UNION ALL BY NAME SELECT source, tag, 1 AS page FROM feed_streams)
    GROUP BY ALL
)
SELECT source, tag, page,
    'https://feed.example/api/v3/' || if(source = 'posts', 'post', 'community') || '/list?sort='
        || sort_order || '&limit=' || page_limit || '&type_=All'
        || if(page > 1, '&page=' || page, '') AS url,
    last_success,
    (SELECT min(due)
     FROM (SELECT date_trunc('hour', last_success) + to_hours(range) AS due FROM range(1, 25))
     WHERE hour(due) % interval_hours = 0) AS next_due
FROM pages JOIN feed_streams USING (source, tag)
