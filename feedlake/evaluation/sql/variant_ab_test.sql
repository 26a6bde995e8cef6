WITH answered AS (
    FROM validation_trials WHERE answer IN (1, -1) AND variant IN ('control', 'candidate')
    QUALIFY count(DISTINCT variant) OVER (PARTITION BY user_id) = 1
), users AS (
    SELECT scope, user_id,
        avg((answer = predicted)::INTEGER) FILTER (variant = 'control') AS control,
        avg((answer = predicted)::INTEGER) FILTER (variant = 'candidate') AS candidate
    FROM answered, unnest(['all', if(community_name IS NULL, 'post', 'community')]) AS own(scope)
    GROUP BY ALL
)
SELECT scope, count(control) AS control_users, count(candidate) AS candidate_users,
    avg(control) AS control_mean, avg(candidate) AS candidate_mean,
    candidate_mean - control_mean AS difference,
    sqrt(var_samp(control) / control_users + var_samp(candidate) / candidate_users) AS std_error,
    difference / nullif(std_error, 0) AS t_value
FROM unnest(['community', 'post', 'all']) AS scopes(scope) LEFT JOIN users USING (scope)
GROUP BY scope
