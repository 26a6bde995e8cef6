SELECT *,
    row_number() OVER (PARTITION BY user_id ORDER BY reached_at, community_name)::INTEGER
        AS milestone,
    if(milestone = 30, 'cold', 'warm') AS mode
FROM (SELECT user_id, community_name, min(rated_at) AS reached_at
      FROM community_ratings WHERE rating IN (1, -1) GROUP BY ALL)
QUALIFY milestone IN (30, 50)
