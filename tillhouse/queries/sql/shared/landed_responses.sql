-- Each page's last usable response.
SELECT *
FROM {{responses}}
WHERE status = 'ok'
QUALIFY row_number() OVER (
    PARTITION BY entity, run_id, page_no ORDER BY fetched_at DESC, payload_id DESC
) = 1
