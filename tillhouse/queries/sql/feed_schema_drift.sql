WITH RECURSIVE nodes AS (
    SELECT entity, run_id, payload_id, record_no, NULL::VARCHAR AS path, content::JSON AS node
    FROM {{landed_elements}}
    WHERE record_id IS NOT NULL
    UNION ALL
    SELECT
        entity, run_id, payload_id, record_no,
        if(json_type(node) = 'ARRAY', path || '[]', concat_ws('.', path, unnest(json_keys(node)))),
        unnest(json_extract(node, '$.*') || json_extract(node, '$[*]'))
    FROM nodes
)
SELECT
    entity, run_id, path,
    CASE json_type(node)
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'number'
        WHEN 'UBIGINT' THEN 'number'
        WHEN 'DOUBLE' THEN 'number'
        ELSE lower(json_type(node))
    END AS json_type,
    count(*) AS occurrences,
    count(DISTINCT (payload_id, record_no)) AS records,
    min(run_id) OVER (PARTITION BY entity, path, json_type) AS first_run_id
FROM nodes
WHERE path IS NOT NULL
GROUP BY 1, 2, 3, 4
