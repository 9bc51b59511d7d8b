WITH steps (step_no, step, entities, net) AS (
    SELECT 1, 'stated_by_headers', count(*), sum(discounted_total) FROM silver_carts
    UNION ALL
    SELECT 2, 'headers_without_lines', count(*), -sum(discounted_total)
    FROM silver_carts ANTI JOIN silver_cart_items USING (cart_id)
    UNION ALL
    SELECT 3, 'headers_differing_from_lines', count(*), sum(gap)
    FROM (
        SELECT coalesce(sum(line_discounted_total), 0) - coalesce(discounted_total, 0) AS gap
        FROM silver_carts JOIN silver_cart_items USING (cart_id)
        GROUP BY cart_id, discounted_total
    )
    WHERE gap != 0
    UNION ALL
    SELECT 4, 'lines_without_header', count(DISTINCT cart_id), sum(line_discounted_total)
    FROM silver_cart_items ANTI JOIN silver_carts USING (cart_id)
    UNION ALL
    SELECT 5, 'lines_of_unknown_products', count(DISTINCT product_id), -sum(line_discounted_total)
    FROM silver_cart_items ANTI JOIN silver_products USING (product_id)
    UNION ALL
    SELECT 6, 'shown_in_gold', count(DISTINCT product_id), sum(line_discounted_total) FROM {{sales}}
)
SELECT step_no, step, entities, coalesce(net, 0)::DECIMAL(22, 2) AS net FROM steps
