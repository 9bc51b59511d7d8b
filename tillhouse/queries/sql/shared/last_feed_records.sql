-- Per entity and id, the last landed record in feed order.
SELECT *
FROM {{landed_elements}}
WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY entity, record_id ORDER BY run_id DESC, page_no DESC, record_no DESC
) = 1
