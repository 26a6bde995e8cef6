SELECT DISTINCT variant, like_score AS threshold,
    count(*) FILTER (answer = 1) OVER (whole ORDER BY like_score DESC) AS true_likes,
    count(*) FILTER (answer = -1) OVER (whole ORDER BY like_score DESC) AS false_likes,
    true_likes / (true_likes + false_likes) AS like_precision,
    true_likes / nullif(count(*) FILTER (answer = 1) OVER whole, 0) AS like_recall,
    false_likes / nullif(count(*) FILTER (answer = -1) OVER whole, 0) AS false_alarm_rate
FROM validation_trials WHERE answer IN (1, -1) AND isfinite(like_score)
WINDOW whole AS (PARTITION BY variant)
