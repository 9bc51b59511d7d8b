SELECT
    product_id,
    row_number() OVER in_order::INTEGER AS version,
    title, category, brand, price,
    run_id AS valid_from_run,
    lead(run_id) OVER in_order AS valid_to_run,
    valid_to_run IS NULL AS is_current
FROM (
    SELECT *, [title, category, brand, price::VARCHAR] AS tracked
    FROM {{product_snapshots}}
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY product_id ORDER BY run_id)
)
WINDOW in_order AS (PARTITION BY product_id ORDER BY run_id)
