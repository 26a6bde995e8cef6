-- with: classified_files
SELECT object_key, source || '_' || tag AS stream, kind, fetch_date,
    unnest(range(len(views)))::INTEGER AS pos, unnest(views) AS v
FROM classified_files WHERE status = 'chosen'
