-- with: rating_actions
SELECT item_kind, user_id, item_key, first(rating ORDER BY rated_at DESC, rating) AS rating,
    max(rated_at) AS rated_at, min(rated_at) AS first_rated_at, count(*) AS times_rated
FROM rating_actions WHERE rating IN (1, -1) GROUP BY ALL
