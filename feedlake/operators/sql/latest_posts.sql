-- with: post_rows
SELECT *, min(fetched_at) OVER post AS first_seen, count(*) OVER post AS sightings,
    max(score) OVER post AS peak_score
FROM post_rows WHERE post_id > 0
WINDOW post AS (PARTITION BY post_id)
QUALIFY row_number() OVER (post ORDER BY fetched_at DESC, source_file DESC, pos DESC) = 1
