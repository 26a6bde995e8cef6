SELECT session_id, user_id, count(*) AS asked,
    count(*) FILTER (predicted = 1 AND answer = 1) AS true_likes,
    count(*) FILTER (predicted = 1 AND answer = -1) AS false_likes,
    count(*) FILTER (predicted = -1 AND answer = -1) AS true_dislikes,
    count(*) FILTER (predicted = -1 AND answer = 1) AS false_dislikes,
    true_likes / nullif(true_likes + false_likes, 0) AS like_precision,
    true_dislikes / nullif(true_dislikes + false_dislikes, 0) AS dislike_precision,
    true_likes / nullif(true_likes + false_dislikes, 0) AS like_recall,
    (true_likes + true_dislikes) / nullif(count(*) FILTER (answer IN (1, -1)), 0) AS accuracy,
    coalesce(accuracy > 0.5, false) AS beats_chance
FROM validation_trials GROUP BY 1, 2
