WITH RECURSIVE ids AS (
    SELECT DISTINCT source_file, transaction_id FROM {{staged_sales}}
), links AS MATERIALIZED (
    SELECT DISTINCT a.source_file AS origin, b.source_file AS target
    FROM ids a
    JOIN ids b USING (transaction_id)
), reach AS (
    SELECT DISTINCT source_file, source_file AS reached FROM stg_raw_lines
    UNION
    SELECT source_file, target FROM reach JOIN links ON origin = reached
)
SELECT source_file, min(reached) AS group_file, count(*) AS group_size
FROM reach
GROUP BY source_file
