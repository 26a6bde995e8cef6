-- with: bronze_files = scheduled_files, silver_quarantine, quality_metrics
SELECT t.source, t.tag, page, run_id, response_id, attempts,
    CASE WHEN response_id IS NULL THEN 'fetch_failed'
        WHEN reason IS NOT NULL THEN 'transform_failed'
        WHEN output_rows = 0 THEN 'empty' ELSE 'written' END AS outcome,
    coalesce(output_rows, 0) AS silver_rows
FROM scheduled_tasks t
LEFT JOIN silver_quarantine ON object_key = response_id || '/data.json'
LEFT JOIN quality_metrics ON source_file = response_id || '/data.json'
