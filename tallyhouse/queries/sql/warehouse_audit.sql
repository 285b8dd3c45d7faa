WITH mentions AS (
    SELECT file_name, 'ledger' AS origin FROM file_ingestion_log
    UNION ALL SELECT source_file, 'log' FROM load_run_log
    UNION ALL SELECT source_file, 'quarantine' FROM error_quarantine
    UNION ALL SELECT source_file, 'facts' FROM fact_sales
), files AS (
    SELECT
        file_name,
        count(*) FILTER (origin = 'log') AS log_rows,
        count(*) FILTER (origin = 'quarantine') AS quarantine_rows,
        count(*) FILTER (origin = 'facts') AS fact_rows
    FROM mentions
    GROUP BY file_name
)
SELECT
    file_name,
    status,
    log_rows AS attempts,
    quarantine_rows,
    fact_rows,
    CASE
        WHEN status IS NULL THEN 'NO_LEDGER'
        WHEN status != 'SUCCESS' THEN 'UNFINISHED'
        WHEN log_rows = 0 THEN 'NO_LOG'
        WHEN row_count != raw_count THEN 'ROW_COUNT'
        WHEN quarantine_rows != error_count THEN 'ERROR_COUNT'
        WHEN fact_rows > valid_count - duplicate_count THEN 'EXTRA_FACTS'
        ELSE 'OK'
    END AS finding
FROM files
LEFT JOIN file_ingestion_log USING (file_name)
LEFT JOIN {{last_attempts}} ON source_file = file_name
