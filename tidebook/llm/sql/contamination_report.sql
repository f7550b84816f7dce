-- Every occurrence of every benchmark window, found by comparing all windows.
WITH texts AS (
    SELECT doc_id, NULL::VARCHAR AS item_id, text FROM documents UNION ALL SELECT NULL, item_id, text FROM benchmark
),
worded AS (
    SELECT doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
items AS (SELECT item_id, words, least(len(words), 10) AS size FROM worded WHERE doc_id IS NULL AND size > 0),
item_windows AS (
    SELECT DISTINCT item_id,
           unnest([array_to_string(words[first : first + size - 1], ' ') FOR first IN range(1, len(words) - size + 2)])
               AS phrase
    FROM items
),
document_windows AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[first : first + size - 1], ' ') FOR first IN range(1, len(words) - size + 2)])
               AS phrase
    FROM worded, (SELECT DISTINCT size FROM items) WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
          FROM document_windows JOIN item_windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, item_ids IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
