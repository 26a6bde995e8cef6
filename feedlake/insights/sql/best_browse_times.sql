-- with: latest_posts, publication_times
WITH hourly AS (
    SELECT community_name, hour(published)::INTEGER AS hour_of_day, count(*) AS posts,
        avg(coalesce(score, 0)) AS mean_score
    FROM latest_posts JOIN publication_times USING (published_date)
    WHERE published IS NOT NULL AND regexp_matches(community_name, '[^\t-\r\x85\pZ]') GROUP BY ALL
)
SELECT *, posts / sum(posts) OVER whole AS share,
    row_number() OVER (whole ORDER BY posts DESC, hour_of_day)::INTEGER AS place
FROM hourly WINDOW whole AS (PARTITION BY community_name) QUALIFY place <= 3
