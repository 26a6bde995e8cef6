-- with: quality_metrics
SELECT f.source, f.tag, f.fetch_date, count(*) FILTER (status = 'unreadable') AS unreadable_files,
    coalesce(sum(len(views)), 0)::BIGINT AS bronze_views,
    coalesce(sum(len(views)) FILTER (status = 'surplus'), 0)::BIGINT AS in_surplus,
    coalesce(sum(len(views)) FILTER (reason IS NOT NULL), 0)::BIGINT AS in_quarantine,
    coalesce(sum(input_views - extracted), 0)::BIGINT AS not_extracted,
    coalesce(sum(extracted - output_rows), 0)::BIGINT AS rule_dropped,
    coalesce(sum(output_rows), 0)::BIGINT AS silver_rows,
    silver_rows / nullif(bronze_views, 0) AS yield_rate
FROM classified_files f
LEFT JOIN file_faults USING (object_key)
LEFT JOIN quality_metrics ON source_file = object_key
GROUP BY 1, 2, 3
