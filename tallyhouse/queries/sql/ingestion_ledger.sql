WITH firsts AS (
    SELECT DISTINCT ON (file_name) * FROM file_status_events ORDER BY event_id
), lasts AS (
    SELECT DISTINCT ON (file_name) * FROM file_status_events ORDER BY event_id DESC
), ledger AS (
    SELECT * FROM file_ingestion_log ANTI JOIN lasts USING (file_name)
    UNION ALL
    SELECT
        file_name, coalesce(s.file_path, f.file_path), l.file_size, coalesce(l.row_count, 0),
        l.status, left(l.error_message, 300), coalesce(s.started_at, f.event_at), l.event_at
    FROM lasts l
    JOIN firsts f USING (file_name)
    LEFT JOIN file_ingestion_log s USING (file_name)
)
SELECT * REPLACE (
    make_timestamp(epoch_us(started_at)) AS started_at,
    make_timestamp(epoch_us(ingested_at)) AS ingested_at
)
FROM ledger
