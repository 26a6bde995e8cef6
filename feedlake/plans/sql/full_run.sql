-- with: bronze_files = landed_files, incremental_refresh
FROM incremental_refresh
