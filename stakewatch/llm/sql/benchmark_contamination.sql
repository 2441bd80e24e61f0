-- The words of each document that lie in a window of some benchmark item.
WITH worded AS (
    SELECT doc_id, item_id, is_item,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text, false AS is_item FROM documents
          UNION ALL BY NAME SELECT item_id, text, true AS is_item FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT doc_id, item_id, is_item, width,
           unnest(range(len(words) - width + 1)) AS start,
           unnest(list_transform(range(len(words) - width + 1),
                                 lambda i: array_to_string(words[i + 1:i + width], ' '))) AS passage
    FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 13)
), hits AS (
    SELECT document.doc_id, CAST(item.item_id AS VARCHAR) AS item,
           unnest(range(document.start, document.start + document.width)) AS word
    FROM windows document JOIN windows item USING (passage)
    WHERE item.is_item AND NOT document.is_item
), totals AS (
    SELECT doc_id, count(DISTINCT word) AS hit_words, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN totals USING (doc_id)
WHERE NOT is_item
