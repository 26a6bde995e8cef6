WITH new_posts AS (
    SELECT date_trunc('week', fetched_at)::DATE AS week_start,
        list_distinct(regexp_extract_all(lower(title), '[\pL\p{Nd}]{3,}')) AS terms
    FROM post_snapshots WHERE post_id > 0
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at, source_file, pos) = 1
), weeks AS (
    SELECT week_start, count(*) AS n FROM new_posts GROUP BY ALL
), uses AS (
    SELECT week_start, term, count(*) AS posts FROM new_posts, unnest(terms) AS t(term) GROUP BY ALL
)
SELECT u.*, coalesce(earlier.posts, 0) AS previous_posts,
    (u.posts / this_week.n) / ((previous_posts + 1) / last_week.n) AS lift,
    row_number() OVER (PARTITION BY u.week_start ORDER BY round(lift, 9) DESC, u.term)::INTEGER
        AS place
FROM uses u
JOIN weeks this_week ON this_week.week_start = u.week_start
JOIN weeks last_week ON last_week.week_start = u.week_start - 7
LEFT JOIN uses earlier ON earlier.term = u.term AND earlier.week_start = u.week_start - 7
WHERE u.posts >= 3 QUALIFY place <= 20
