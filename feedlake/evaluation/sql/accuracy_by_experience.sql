WITH banded AS (
    SELECT *, least(100, 10 * ((
        SELECT count(DISTINCT r.community_name) FROM community_ratings r
        WHERE r.user_id = t.user_id AND rating IN (1, -1) AND rated_at < asked_at
    ) // 10))::INTEGER AS band
    FROM validation_trials t WHERE answer IN (1, -1)
)
SELECT variant, band,
    CASE WHEN band < 30 THEN 'none' WHEN band < 50 THEN 'cold' ELSE 'warm' END AS mode,
    count(*) AS trials, count(*) FILTER (answer = predicted) AS correct,
    count(DISTINCT user_id) AS users, correct / trials AS accuracy,
    accuracy > CASE WHEN band >= 50 THEN 0.75 WHEN band >= 30 THEN 0.6 END AS meets_target
FROM banded GROUP BY variant, band
