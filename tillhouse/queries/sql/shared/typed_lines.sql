-- The unmerged lines of each distinct `doc` among `records`.
SELECT
    doc,
    line_no,
    TRY_CAST(regexp_extract(line ->> '$.id', '^ *([+-]?\d+) *$', 1) AS BIGINT) AS product_id,
    TRY_CAST(regexp_extract(line ->> '$.quantity', '^ *([+-]?\d+) *$', 1) AS INTEGER) AS quantity,
    TRY_CAST(line ->> '$.price' AS DECIMAL(10, 2)) AS unit_price,
    TRY_CAST(line ->> '$.discountPercentage' AS DECIMAL(5, 2)) AS discount_percentage,
    TRY_CAST(line ->> '$.total' AS DECIMAL(12, 2)) AS line_total,
    TRY_CAST(line ->> '$.discountedTotal' AS DECIMAL(12, 2)) AS line_discounted_total,
    [
        if(product_id IS NULL AND (line ->> '$.id') IS NOT NULL, 'products.id', NULL),
        if(quantity IS NULL AND (line ->> '$.quantity') IS NOT NULL, 'products.quantity', NULL),
        if(unit_price IS NULL AND (line ->> '$.price') IS NOT NULL, 'products.price', NULL),
        if(discount_percentage IS NULL AND (line ->> '$.discountPercentage') IS NOT NULL,
            'products.discountPercentage', NULL),
        if(line_total IS NULL AND (line ->> '$.total') IS NOT NULL, 'products.total', NULL),
        if(line_discounted_total IS NULL AND (line ->> '$.discountedTotal') IS NOT NULL,
            'products.discountedTotal', NULL)
    ].list_distinct() AS bad_on_line
FROM (
    SELECT doc, unnest(lines) AS line, generate_subscripts(lines, 1)::INTEGER AS line_no
    FROM (SELECT DISTINCT doc, json_extract(doc, '$.products[*]') AS lines FROM {{documents}})
)
