-- The elements of every usable response, earlier tries too.
SELECT
    *,
    TRY_CAST(regexp_extract(content ->> '$.id', '^ *([+-]?\d+) *$', 1) AS BIGINT) AS record_id
FROM (
    SELECT
        payload_id, entity, run_id, page_no, fetched_at,
        unnest(range(1, json_array_length(elements)::BIGINT + 1))::INTEGER AS record_no,
        nullif(unnest(json_extract(elements, '$[*]'))::VARCHAR, 'null') AS content
    FROM {{responses}}
    WHERE status = 'ok'
)
