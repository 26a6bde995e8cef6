-- with: post_rows, community_rows
SELECT 'posts' AS source, * FROM (SELECT COLUMNS(*)::VARCHAR FROM post_rows)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    COLUMNS(* EXCLUDE (tag, fetched_at, source_file, pos, run_id, loaded_at))))
UNION ALL
SELECT 'communities', * FROM (SELECT COLUMNS(*)::VARCHAR FROM community_rows)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    COLUMNS(* EXCLUDE (tag, fetched_at, source_file, pos, run_id, loaded_at))))
