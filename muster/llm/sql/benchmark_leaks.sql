WITH texts AS (
    SELECT doc_id, NULL AS item_id, true AS is_document, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, false, text FROM benchmark
), worded AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE NOT is_document AND words != []
), stretches AS (
    SELECT doc_id, item_id, is_document, width,
           unnest(range(len(words) - width + 1)) AS first,
           unnest([array_to_string(words[i + 1:i + width], ' ')
                   FOR i IN range(len(words) - width + 1)]) AS stretch
    FROM worded JOIN widths ON is_document OR width = least(len(words), 10)
), hits AS (
    SELECT d.doc_id, i.item_id, unnest(range(d.first, d.first + d.width)) AS word
    FROM stretches d JOIN stretches i USING (stretch)
    WHERE d.is_document AND NOT i.is_document
), leaks AS (
    SELECT doc_id, count(DISTINCT word) AS hit, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM worded LEFT JOIN leaks USING (doc_id)
WHERE is_document
