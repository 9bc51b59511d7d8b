-- Each response once, with its status and, if it is usable, its array.
WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS envelope FROM feed_payloads
)
SELECT
    * EXCLUDE (envelope),
    CASE
        WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
        WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'blank'
        WHEN envelope IS NULL THEN 'malformed'
        WHEN json_type(envelope, '$.' || entity) = 'ARRAY' THEN 'ok'
        ELSE 'no_array'
    END AS status,
    CASE WHEN status = 'ok' THEN json_extract(envelope, '$.' || entity) END AS elements
FROM parsed
