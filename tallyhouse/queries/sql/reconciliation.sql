WITH contributions AS (
    SELECT raw_count AS raw, 0 AS clean, error_count AS errors, valid_count AS valid,
        late_record_count AS late
    FROM load_run_log
    UNION ALL
    SELECT 0, count(*), 0, 0, 0 FROM fact_sales
)
SELECT
    sum(raw)::BIGINT AS raw_total,
    sum(clean)::BIGINT AS clean_loaded,
    sum(errors)::BIGINT AS error_total,
    sum(valid - clean)::BIGINT AS duplicates_removed,
    sum(late)::BIGINT AS late_total
FROM contributions
