-- with: post_rows
SELECT tag, fetched_at::DATE AS fetch_date, count(*) AS row_count,
    count(DISTINCT hour(fetched_at)) AS hours, count(DISTINCT source_file) AS source_files,
    count(DISTINCT post_id) AS posts, sum(coalesce(score, 0))::BIGINT AS score_sum
FROM post_rows GROUP BY ALL
