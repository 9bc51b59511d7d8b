WITH offered (target_table, batch, row_key, bad, missing) AS (
    (
        WITH records AS (SELECT content FROM bronze_products)
        SELECT 'silver_products', 'raw', [product_id], len(bad) > 0, len(missing) > 0
        FROM {{typed_products}}
    )
    UNION ALL
    (
        WITH records AS (SELECT content FROM bronze_carts)
        SELECT 'silver_carts', 'raw', [cart_id], len(bad) > 0, cart_id IS NULL OR user_id IS NULL
        FROM {{typed_headers}}
        UNION ALL
        SELECT
            'silver_cart_items', 'raw', [cart_id, product_id],
            len(bad_on_line) > 0 OR list_has_any(bad, ['id', 'userId']),
            list_count([cart_id, user_id, product_id, quantity, unit_price]) < 5
        FROM {{typed_headers}} JOIN {{typed_lines}} USING (doc)
    )
    UNION ALL
    SELECT 'silver_products', 'prepared', [product_id], false, false FROM {{current_products}}
    UNION ALL
    SELECT 'silver_carts', 'prepared', [cart_id], false, false FROM {{current_carts}}
    UNION ALL
    SELECT 'silver_cart_items', 'prepared', [cart_id, product_id], false, false
    FROM {{current_items}}
)
SELECT
    target_table,
    batch,
    count(row_key) AS batch_rows,
    count(*) FILTER (bad) AS bad_values,
    count(*) FILTER (missing AND NOT bad) AS missing_required,
    count(DISTINCT row_key) FILTER (holders > 1 AND NOT bad AND NOT missing) AS repeated_keys,
    bad_values + missing_required + repeated_keys = 0 AS loaded,
    if(loaded, batch_rows, 0) AS stored_rows
FROM (
    SELECT target_table, unnest(['raw', 'prepared']) AS batch
    FROM unnest(['silver_products', 'silver_carts', 'silver_cart_items']) AS names (target_table)
)
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY target_table, batch, row_key, bad, missing) AS holders
    FROM offered
) USING (target_table, batch)
GROUP BY target_table, batch
