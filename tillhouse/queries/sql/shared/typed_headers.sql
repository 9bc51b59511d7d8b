-- The rows of `records` read as cart headers.
SELECT
    *,
    TRY_CAST(regexp_extract(doc ->> 'id', '^ *([+-]?\d+) *$', 1) AS BIGINT) AS cart_id,
    TRY_CAST(regexp_extract(doc ->> 'userId', '^ *([+-]?\d+) *$', 1) AS BIGINT) AS user_id,
    TRY_CAST(doc ->> 'total' AS DECIMAL(12, 2)) AS total,
    TRY_CAST(doc ->> 'discountedTotal' AS DECIMAL(12, 2)) AS discounted_total,
    TRY_CAST(regexp_extract(doc ->> 'totalProducts', '^ *([+-]?\d+) *$', 1) AS INTEGER)
        AS total_products,
    TRY_CAST(regexp_extract(doc ->> 'totalQuantity', '^ *([+-]?\d+) *$', 1) AS INTEGER)
        AS total_quantity,
    [
        if(cart_id IS NULL AND (doc ->> 'id') IS NOT NULL, 'id', NULL),
        if(user_id IS NULL AND (doc ->> 'userId') IS NOT NULL, 'userId', NULL),
        if(total IS NULL AND (doc ->> 'total') IS NOT NULL, 'total', NULL),
        if(discounted_total IS NULL AND (doc ->> 'discountedTotal') IS NOT NULL,
            'discountedTotal', NULL),
        if(total_products IS NULL AND (doc ->> 'totalProducts') IS NOT NULL, 'totalProducts', NULL),
        if(total_quantity IS NULL AND (doc ->> 'totalQuantity') IS NOT NULL, 'totalQuantity', NULL)
    ].list_distinct() AS bad
FROM {{documents}}
