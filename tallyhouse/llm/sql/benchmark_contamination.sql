WITH doc AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), item AS (
    SELECT item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 13) AS n
    FROM benchmark
), item_window AS (
    SELECT item_id, array_to_string(words[i:i + n - 1], ' ') AS wording
    FROM item, unnest(range(1, len(words) - n + 2)) AS starts(i)
    WHERE n > 0
), doc_window AS (
    SELECT doc_id, i, n, array_to_string(words[i:i + n - 1], ' ') AS wording
    FROM doc, (SELECT DISTINCT n FROM item WHERE n > 0),
        unnest(range(1, len(words) - n + 2)) AS starts(i)
), hit AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM (SELECT doc_id, item_id, unnest(range(i, i + n)) AS word
        FROM doc_window JOIN item_window USING (wording))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * hit.n_hit >= len(words), false) AS contaminated
FROM doc LEFT JOIN hit USING (doc_id)
