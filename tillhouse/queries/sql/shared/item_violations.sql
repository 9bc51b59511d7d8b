-- The violations among `items`, given `carts` and `products`, apart for each value of `stage`.
SELECT stage, rule_name, 'reject' AS severity, entity_key, details
FROM (
    SELECT
        stage,
        cart_id || '/' || product_id AS entity_key,
        CASE WHEN known IS NULL
            THEN concat('product_id=', product_id, ' absent de silver_products')
        END AS items_product_fk,
        CASE WHEN owner IS NULL
            THEN concat('cart_id=', cart_id, ' absent de silver_carts')
        END AS items_cart_fk,
        CASE WHEN owner != user_id
            THEN concat('user_id ligne=', user_id, ', user_id en-tete=', owner)
        END AS items_user_matches_cart,
        CASE WHEN quantity <= 0 OR unit_price < 0 OR discount_percentage NOT BETWEEN 0 AND 100
            THEN concat('quantity=', quantity, ', unit_price=', unit_price,
                ', discount_percentage=', discount_percentage)
        END AS items_domain_valid,
        CASE WHEN abs(line_total - due) > 0.01
            THEN concat('line_total=', line_total, ', attendu=', due)
        END AS items_line_total_consistent,
        CASE WHEN line_discounted_total > line_total THEN concat(
            'line_discounted_total=', line_discounted_total, ' superieur a line_total=', line_total
        ) END AS items_discounted_le_total
    FROM (SELECT *, unit_price::DECIMAL(24, 2) * quantity AS due FROM items)
    LEFT JOIN (SELECT stage, product_id, true AS known FROM products) USING (stage, product_id)
    LEFT JOIN (SELECT stage, cart_id, user_id AS owner FROM carts) USING (stage, cart_id)
) UNPIVOT (details FOR rule_name IN (COLUMNS('^items_')))
UNION ALL
SELECT stage, rule_name, 'blocking', cart_id::VARCHAR, details
FROM (
    SELECT
        stage,
        cart_id,
        CASE WHEN abs(total - gross) > 0.01 THEN concat(
            'total en-tete=', total, ', somme des lignes=', gross, ', ecart=', total - gross
        ) END AS items_reconciliation,
        CASE WHEN total_quantity != units
            THEN concat('total_quantity en-tete=', total_quantity, ', somme des lignes=', units)
        END AS items_quantity_matches_cart
    FROM (
        SELECT stage, cart_id, sum(line_total) AS gross, sum(quantity) AS units
        FROM items GROUP BY ALL
    )
    JOIN carts USING (stage, cart_id)
) UNPIVOT (details FOR rule_name IN (COLUMNS('^items_')))
