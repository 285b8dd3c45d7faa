-- The last run-log row of each file, with totals over all of its rows.
SELECT
    *,
    count(*) OVER (PARTITION BY source_file) AS attempts,
    sum(raw_count) OVER (PARTITION BY source_file) AS all_raw
FROM load_run_log
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY run_at DESC, run_id DESC) = 1
