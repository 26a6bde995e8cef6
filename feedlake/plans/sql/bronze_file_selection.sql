-- with: classified_files
SELECT folder, min(object_key) FILTER (status = 'chosen') AS source_file,
    min(kind) FILTER (status = 'chosen') AS kind,
    count(*) FILTER (status = 'ignored') AS ignored,
    count(*) FILTER (status = 'unreadable') AS unreadable,
    count(*) FILTER (status = 'surplus') AS surplus
FROM classified_files GROUP BY folder
