SELECT * EXCLUDE (run_id, run_at) RENAME (duplicate_count AS within_file_duplicates)
FROM load_run_log
ORDER BY source_file
