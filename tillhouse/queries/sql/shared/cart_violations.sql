-- The violations among `carts`, apart for each value of `stage` in `stages`.
SELECT stage, rule_name, 'reject' AS severity, cart_id::VARCHAR AS entity_key, details
FROM (
    SELECT
        stage,
        cart_id,
        CASE WHEN total < 0 OR discounted_total < 0
            THEN concat('total=', total, ', discounted_total=', discounted_total)
        END AS carts_amounts_non_negative,
        CASE WHEN discounted_total > total
            THEN concat('discounted_total=', discounted_total, ' superieur a total=', total)
        END AS carts_discounted_le_total,
        CASE WHEN total_products <= 0 OR total_quantity <= 0
            THEN concat('total_products=', total_products, ', total_quantity=', total_quantity)
        END AS carts_counters_positive,
        CASE WHEN total_quantity < total_products THEN concat(
            'total_quantity=', total_quantity, ' inferieur a total_products=', total_products
        ) END AS carts_quantity_ge_products
    FROM carts
) UNPIVOT (details FOR rule_name IN (COLUMNS('^carts_')))
UNION ALL
SELECT stage, 'carts_not_empty', 'blocking', NULL, 'silver_carts ne contient aucune ligne'
FROM stages ANTI JOIN carts USING (stage)
