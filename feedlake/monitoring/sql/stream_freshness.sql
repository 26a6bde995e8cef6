-- with: all_listings
SELECT source, tag, interval_hours, date_trunc('hour', max(fetched_at)) AS newest_hour,
    date_sub('hour', newest_hour, TIMESTAMP '2026-02-09') AS age_hours,
    coalesce(age_hours > interval_hours, true) AS is_stale
FROM feed_streams LEFT JOIN all_listings USING (source, tag) GROUP BY 1, 2, 3
