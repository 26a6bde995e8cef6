WITH liked AS (
    SELECT user_id, date_trunc('week', rated_at)::DATE AS week_start, category,
        count(DISTINCT community_name) AS n
    FROM community_ratings JOIN community_categories USING (community_name)
    WHERE rating = 1 AND category IS NOT NULL GROUP BY ALL
), shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY user_id, week_start) AS share FROM liked
), weeks AS (
    SELECT user_id, week_start, sum(n)::BIGINT AS likes,
        first(category ORDER BY n DESC, category) AS top_category, max(share) AS top_share,
        lag(week_start) OVER (PARTITION BY user_id ORDER BY week_start) AS previous_week
    FROM shares GROUP BY user_id, week_start
)
SELECT *, if(previous_week IS NULL, NULL, 1 - (
    SELECT coalesce(sum(least(a.share, b.share)), 0)
    FROM shares a JOIN shares b USING (user_id, category)
    WHERE a.user_id = w.user_id AND a.week_start = w.week_start AND b.week_start = w.previous_week
)) AS drift
FROM weeks w
