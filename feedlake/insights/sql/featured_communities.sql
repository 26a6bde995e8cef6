-- with: post_rows
WITH weeks AS (
    SELECT date_trunc('week', fetched_at)::DATE AS week_start, community_name,
        count(*) AS sightings, count(DISTINCT post_id) AS posts,
        count(DISTINCT post_id) FILTER (featured_community OR featured_local) AS featured_posts
    FROM post_rows WHERE post_id > 0 AND regexp_matches(community_name, '[^\t-\r\x85\pZ]')
    GROUP BY ALL
), chart AS (
    SELECT *, sightings / sum(sightings) OVER whole AS share,
        row_number() OVER (whole ORDER BY sightings DESC, community_name)::INTEGER AS place
    FROM weeks WINDOW whole AS (PARTITION BY week_start)
)
SELECT chart.*, earlier.place AS previous_place
FROM chart LEFT JOIN chart earlier
    ON earlier.community_name = chart.community_name AND earlier.week_start = chart.week_start - 7
WHERE chart.place <= 20
