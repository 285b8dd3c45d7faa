WITH errors AS (
    SELECT source_file AS file_name, count(error_reason) AS rejected
    FROM {{landed_lines}}
    GROUP BY source_file
), attempted AS (
    SELECT
        file_name,
        file_size,
        if(decision = 'LOAD', 'SUCCESS', 'FAILED') AS status,
        if(decision = 'LOAD', data_lines, 0) AS row_count,
        (decision = 'LOAD')::BIGINT AS log_rows_added,
        coalesce(rejected, 0) AS quarantine_rows_added
    FROM {{landed_files}}
    LEFT JOIN errors USING (file_name)
    WHERE decision IN ('LOAD', 'BAD_HEADER')
), ledger AS (
    SELECT * FROM attempted
    UNION ALL
    SELECT file_name, file_size, status, row_count, 0, 0
    FROM file_ingestion_log
    ANTI JOIN attempted USING (file_name)
)
SELECT ledger.*, coalesce(fact_rows, 0) AS fact_rows
FROM ledger
LEFT JOIN {{loaded_files}} USING (file_name)
