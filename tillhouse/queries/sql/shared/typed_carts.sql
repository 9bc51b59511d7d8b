-- The rows of `records` read as carts, with their merged lines as `items`, a reason and fields.
WITH merged AS (
    SELECT
        doc,
        product_id,
        sum(quantity) AS units,
        min(unit_price) AS unit_price,
        min(discount_percentage) AS discount_percentage,
        sum(line_total) AS gross,
        sum(line_discounted_total) AS net,
        flatten(list(bad_on_line)) AS bad_on_line
    FROM {{typed_lines}}
    GROUP BY doc, product_id
),
nested AS (
    SELECT
        doc,
        list({
            'product_id': product_id,
            'quantity': TRY_CAST(units AS INTEGER),
            'unit_price': unit_price,
            'discount_percentage': discount_percentage,
            'line_total': TRY_CAST(gross AS DECIMAL(12, 2)),
            'line_discounted_total': TRY_CAST(net AS DECIMAL(12, 2))
        }) AS items,
        flatten(list(bad_on_line || [
            if(units NOT BETWEEN -2147483648 AND 2147483647, 'products.quantity', NULL),
            if(abs(gross) >= 10000000000, 'products.total', NULL),
            if(abs(net) >= 10000000000, 'products.discountedTotal', NULL)
        ])) AS bad_on_lines,
        flatten(list([
            if(product_id IS NULL, 'products.id', NULL),
            if(units IS NULL, 'products.quantity', NULL),
            if(unit_price IS NULL, 'products.price', NULL)
        ])) AS missing_on_lines
    FROM merged
    GROUP BY doc
)
SELECT
    *,
    list_distinct(list_concat(bad, bad_on_lines)) AS all_bad,
    list_distinct(list_concat(
        [if(cart_id IS NULL, 'id', NULL), if(user_id IS NULL, 'userId', NULL)], missing_on_lines
    )) AS missing,
    CASE
        WHEN doc IS NULL THEN 'not_object'
        WHEN json_type(doc, '$.products') != 'ARRAY' THEN 'not_array'
        WHEN len(all_bad) > 0 THEN 'bad_value'
        WHEN len(missing) > 0 THEN 'missing_required'
    END AS reason,
    CASE reason
        WHEN 'not_array' THEN 'products'
        WHEN 'bad_value' THEN array_to_string(list_sort(all_bad), ',')
        WHEN 'missing_required' THEN array_to_string(list_sort(missing), ',')
    END AS fields
FROM {{typed_headers}}
LEFT JOIN nested USING (doc)
