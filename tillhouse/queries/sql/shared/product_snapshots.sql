SELECT *
FROM {{delivered_products}}
SEMI JOIN {{landed_responses}} USING (payload_id)
QUALIFY row_number() OVER (
    PARTITION BY run_id, product_id ORDER BY page_no DESC, record_no DESC
) = 1
