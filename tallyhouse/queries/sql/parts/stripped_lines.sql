-- The landed lines without outer white space, and their physical place in the file.
SELECT
    file_name,
    row_number() OVER (PARTITION BY file_name ORDER BY line_pos) AS place,
    regexp_replace(
        line_text, '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g'
    ) AS text
FROM landing_lines
WHERE line_text IS NOT NULL
