WITH ids AS (
    SELECT source_file, transaction_id, count(*) OVER (PARTITION BY source_file) AS size
    FROM (SELECT DISTINCT source_file, transaction_id FROM {{staged_sales}})
)
SELECT
    a.source_file AS file_a,
    b.source_file AS file_b,
    count(*) AS shared_ids,
    a.size AS ids_a,
    b.size AS ids_b,
    count(*) / least(a.size, b.size) AS containment
FROM ids a
JOIN ids b ON a.transaction_id = b.transaction_id AND a.source_file < b.source_file
GROUP BY a.source_file, b.source_file, a.size, b.size
