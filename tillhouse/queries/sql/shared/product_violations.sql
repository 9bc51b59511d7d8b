-- The violations among `products`, apart for each value of `stage` in `stages`.
WITH shown AS (
    SELECT
        *,
        list_transform([title, category, availability_status], lambda t:
            if(contains(t, '\'), 'E', '') || '''' || replace(replace(t, '\', '\\'), '''', '''''')
            || '''') AS texts,
        list_transform([source_created_at, source_updated_at], lambda t:
            (t AT TIME ZONE 'UTC')::VARCHAR || '+00') AS times
    FROM products
),
by_row AS (
    SELECT stage, product_id, 'products_mandatory_not_blank' AS rule_name,
        concat('title=', texts[1], ', category=', texts[2]) AS details
    FROM shown WHERE regexp_full_match(title, ' *') OR regexp_full_match(category, ' *')
    UNION ALL
    SELECT stage, product_id, 'products_domain_valid',
        concat('price=', price, ', discount=', discount_percentage, ', rating=', rating,
            ', stock=', stock, ', min_order=', minimum_order_quantity)
    FROM shown
    WHERE price < 0 OR discount_percentage NOT BETWEEN 0 AND 100 OR rating NOT BETWEEN 0 AND 5
        OR stock < 0 OR minimum_order_quantity <= 0
    UNION ALL
    SELECT stage, product_id, 'products_stock_status_coherent',
        concat('availability_status=', texts[3], ' mais stock=', stock)
    FROM shown
    WHERE availability_status = 'Out of Stock' AND stock > 0
        OR stock = 0 AND availability_status != 'Out of Stock'
    UNION ALL
    SELECT stage, product_id, 'products_updated_not_future', 'source_updated_at=' || times[2]
    FROM shown WHERE source_updated_at > TIMESTAMPTZ '2025-01-01 00:00:00+00'
    UNION ALL
    SELECT stage, product_id, 'products_updated_after_created',
        concat('created=', times[1], ', updated=', times[2])
    FROM shown WHERE source_updated_at < source_created_at
)
SELECT stage, rule_name, 'reject' AS severity, product_id::VARCHAR AS entity_key, details
FROM by_row
UNION ALL
SELECT stage, 'products_sku_unique', 'reject', sku, count(*) || ' produits partagent ce sku'
FROM products WHERE NOT regexp_full_match(sku, ' *') GROUP BY stage, sku HAVING count(*) > 1
UNION ALL
SELECT stage, 'products_not_empty', 'blocking', NULL, 'silver_products ne contient aucune ligne'
FROM stages ANTI JOIN products USING (stage)
UNION ALL
SELECT stage, 'products_brand_completeness', 'warning', NULL,
    concat('taux de brand nuls = ', (2000 * unbranded + size) // (2 * size) * 0.1, ' pourcent')
FROM (
    SELECT stage, count(*) AS size, count(*) - count(brand) AS unbranded
    FROM products GROUP BY stage
)
WHERE 10 * unbranded > 3 * size
