SELECT
    entity, run_id, page_no,
    count(*) AS tries,
    max(fetched_at) AS last_tried_at,
    last(status ORDER BY fetched_at, payload_id) AS last_status
FROM {{responses}}
ANTI JOIN {{landed_responses}} USING (entity, run_id, page_no)
GROUP BY ALL
