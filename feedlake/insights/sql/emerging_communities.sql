-- with: daily_readings, publication_times
WITH trends AS (
    SELECT url,
        last(COLUMNS(['community_name', 'subscribers', 'published_date']) ORDER BY fetch_date),
        count(*) AS days_seen,
        regr_slope(ln(subscribers + 1), fetch_date - DATE '2026-01-01') AS daily_growth
    FROM daily_readings GROUP BY url
)
SELECT row_number() OVER (ORDER BY round(daily_growth, 9) DESC, url)::INTEGER AS place, url,
    community_name, subscribers, days_seen, daily_growth
FROM trends JOIN publication_times USING (published_date)
WHERE published >= '2025-12-11' AND days_seen >= 3 AND round(daily_growth, 9) > 0
QUALIFY place <= 100
