WITH events AS (
    SELECT *, lead(status) OVER in_file AS next_status, lead(event_at) OVER in_file AS next_at
    FROM (SELECT DISTINCT * FROM file_status_events)
    WINDOW in_file AS (PARTITION BY file_name ORDER BY event_id)
)
SELECT
    event_id,
    file_name,
    (row_number() OVER (PARTITION BY file_name ORDER BY event_id))::INT AS attempt_no,
    make_timestamp(epoch_us(event_at)) AS started_at,
    if(next_status = 'PROCESSING', 'ABANDONED', coalesce(next_status, 'OPEN')) AS outcome,
    if(next_status != 'PROCESSING', epoch_us(next_at) - epoch_us(event_at), NULL) AS duration_us
FROM events
WHERE status = 'PROCESSING'
