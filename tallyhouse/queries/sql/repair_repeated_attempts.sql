SELECT
    source_file,
    attempts,
    run_id,
    raw_count,
    raw_count - count(*) FILTER (quarantined_at >= run_at) AS valid_count,
    count(*) FILTER (quarantined_at >= run_at) AS error_count,
    count(*) FILTER (quarantined_at < run_at) AS stale_quarantine_rows,
    (all_raw - raw_count)::BIGINT AS overcounted_raw
FROM {{last_attempts}}
LEFT JOIN error_quarantine USING (source_file)
GROUP BY source_file, attempts, run_id, raw_count, all_raw
