WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
),
spans AS (SELECT DISTINCT least(len(words), 10) AS span FROM texts WHERE is_item AND len(words) > 0),
windows AS (
    SELECT is_item, id, span, unnest(
        [{'start': start, 'words': array_to_string(words[start:start + span - 1], ' ')}
         FOR start IN range(1, len(words) - span + 2)],
        recursive := true
    )
    FROM texts
    JOIN spans ON NOT is_item OR span = least(len(words), 10)
),
hits AS (
    SELECT document.id, item.id::VARCHAR AS item_id, unnest(range(document.start, document.start + item.span)) AS place
    FROM windows document
    JOIN windows item USING (words)
    WHERE item.is_item AND NOT document.is_item
),
found AS (SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items FROM hits GROUP BY id)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM texts
LEFT JOIN found USING (id)
WHERE NOT is_item
