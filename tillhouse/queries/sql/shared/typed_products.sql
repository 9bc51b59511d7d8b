-- The rows of `records` read as products, with the reason and fields that refuse them.
WITH product_values AS (
    SELECT
        *,
        TRY_CAST(regexp_extract(doc ->> 'id', '^ *([+-]?\d+) *$', 1) AS BIGINT) AS product_id,
        doc ->> 'title' AS title,
        doc ->> 'category' AS category,
        doc ->> 'brand' AS brand,
        doc ->> 'sku' AS sku,
        TRY_CAST(doc ->> 'price' AS DECIMAL(10, 2)) AS price,
        TRY_CAST(doc ->> 'discountPercentage' AS DECIMAL(5, 2)) AS discount_percentage,
        TRY_CAST(doc ->> 'rating' AS DECIMAL(3, 2)) AS rating,
        TRY_CAST(regexp_extract(doc ->> 'stock', '^ *([+-]?\d+) *$', 1) AS INTEGER) AS stock,
        doc ->> 'availabilityStatus' AS availability_status,
        TRY_CAST(regexp_extract(doc ->> 'minimumOrderQuantity', '^ *([+-]?\d+) *$', 1) AS INTEGER)
            AS minimum_order_quantity,
        TRY_CAST(doc ->> '$.meta.createdAt' AS TIMESTAMPTZ) AS source_created_at,
        TRY_CAST(doc ->> '$.meta.updatedAt' AS TIMESTAMPTZ) AS source_updated_at
    FROM {{documents}}
),
product_faults AS (
    SELECT
        *,
        list_filter([
            if(product_id IS NULL, 'id', NULL),
            if(title IS NULL, 'title', NULL),
            if(category IS NULL, 'category', NULL),
            if(price IS NULL, 'price', NULL),
            if(discount_percentage IS NULL, 'discountPercentage', NULL),
            if(rating IS NULL, 'rating', NULL),
            if(stock IS NULL, 'stock', NULL),
            if(minimum_order_quantity IS NULL, 'minimumOrderQuantity', NULL),
            if(source_created_at IS NULL, 'meta.createdAt', NULL),
            if(source_updated_at IS NULL, 'meta.updatedAt', NULL)
        ], lambda name: name IS NOT NULL) AS unset,
        list_filter(unset, lambda name: (doc ->> ('$.' || name)) IS NOT NULL) AS bad,
        list_intersect(unset, ['id', 'title', 'category', 'price']) AS missing
    FROM product_values
)
SELECT
    *,
    CASE
        WHEN doc IS NULL THEN 'not_object'
        WHEN len(bad) > 0 THEN 'bad_value'
        WHEN len(missing) > 0 THEN 'missing_required'
    END AS reason,
    CASE reason
        WHEN 'bad_value' THEN array_to_string(list_sort(bad), ',')
        WHEN 'missing_required' THEN array_to_string(list_sort(missing), ',')
    END AS fields
FROM product_faults
