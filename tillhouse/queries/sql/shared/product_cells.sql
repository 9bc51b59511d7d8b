-- One row per product of `compared` and column other than the id, with the value as text.
SELECT * REPLACE (product_id::BIGINT AS product_id)
FROM (
    SELECT COLUMNS(*)::VARCHAR
    FROM (
        SELECT
            side, product_id, title, category, brand, sku, price, discount_percentage, rating,
            stock, availability_status, minimum_order_quantity, source_created_at, source_updated_at
        FROM compared
    )
) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (side, product_id))))
