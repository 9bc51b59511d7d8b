WITH lines AS (
    SELECT
        *,
        row_number() OVER (ORDER BY doc_id, line_no) AS place,
        list_distinct(regexp_extract_all(lower(line), '[^ \t-\r]+')) AS tokens
    FROM (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
    )
),
entries AS (SELECT place, len(tokens) AS size, unnest(tokens) AS token FROM lines),
repeats AS (
    SELECT DISTINCT later.place, true AS removed
    FROM entries AS later
    JOIN entries AS earlier ON later.token = earlier.token AND earlier.place < later.place
    GROUP BY later.place, earlier.place, later.size, earlier.size
    HAVING 10 * count(*) >= 8 * (later.size + earlier.size - count(*))
)
SELECT
    doc_id,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (removed IS NULL), '')
    END AS text,
    count(line) AS n_lines,
    count(removed) AS n_removed
FROM (SELECT doc_id FROM documents)
LEFT JOIN lines USING (doc_id)
LEFT JOIN repeats USING (place)
GROUP BY doc_id
