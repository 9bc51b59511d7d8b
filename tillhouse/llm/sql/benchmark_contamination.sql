WITH texts AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id, text, true AS is_document FROM documents
        UNION ALL BY NAME
        SELECT item_id::VARCHAR AS item_id, text, false AS is_document FROM benchmark
    )
),
windows AS (
    SELECT item_id, least(len(words), 13) AS width, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: words[i:i + width - 1]
    )) AS passage
    FROM texts
    WHERE NOT is_document AND len(words) > 0
),
passages AS (
    SELECT doc_id, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: {first: i, passage: words[i:i + width - 1]}
    ), max_depth := 2)
    FROM texts, (SELECT DISTINCT width FROM windows)
    WHERE is_document
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS places, list_sort(list(DISTINCT item_id)) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(first, first + width)) AS place
        FROM passages JOIN windows USING (passage)
    )
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(places, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts
LEFT JOIN hits USING (doc_id)
WHERE is_document
