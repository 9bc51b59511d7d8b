SELECT
    product_id, title, price,
    doc ->> '$.meta.barcode' AS barcode,
    TRY_CAST(doc ->> '$.weight' AS DECIMAL(10, 2)) AS weight,
    TRY_CAST(doc ->> '$.dimensions.width' AS DECIMAL(10, 2)) AS width,
    TRY_CAST(doc ->> '$.dimensions.height' AS DECIMAL(10, 2)) AS height,
    TRY_CAST(doc ->> '$.dimensions.depth' AS DECIMAL(10, 2)) AS depth,
    if(json_type(doc, '$.images') = 'ARRAY', json_array_length(doc, '$.images'), NULL)::INTEGER
        AS image_count
FROM silver_products
LEFT JOIN (SELECT product_id, doc FROM {{current_products}}) USING (product_id)
