-- with: daily_readings
SELECT url, fetch_date, community_name, subscribers, lag(fetch_date) OVER days AS previous_date,
    subscribers - lag(subscribers) OVER days AS gained,
    gained / (fetch_date - previous_date) AS gained_per_day,
    gained / nullif(lag(subscribers) OVER days, 0) AS growth_rate
FROM daily_readings WINDOW days AS (PARTITION BY url ORDER BY fetch_date)
