SELECT
    entity, run_id, page_no, payload_id, tries,
    strlen(body) AS body_bytes,
    sha256(body) AS body_sha256
FROM {{landed_responses}}
JOIN (
    SELECT entity, run_id, page_no, count(DISTINCT payload_id) AS tries
    FROM feed_payloads GROUP BY ALL
) USING (entity, run_id, page_no)
