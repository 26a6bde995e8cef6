-- with: daily_readings
WITH weeks AS (
    SELECT date_trunc('week', fetch_date)::DATE AS week_start, url,
        last(community_name ORDER BY fetch_date) AS community_name,
        first(subscribers ORDER BY fetch_date) AS first_subscribers,
        last(subscribers ORDER BY fetch_date) AS last_subscribers,
        last_subscribers - first_subscribers AS gained
    FROM daily_readings GROUP BY 1, 2
)
SELECT *, if(gained > 0, 'gaining', 'losing') AS direction,
    row_number() OVER (PARTITION BY week_start, direction ORDER BY abs(gained) DESC, url)::INTEGER
        AS place
FROM weeks WHERE gained != 0 QUALIFY place <= 10
