SELECT
    cart_id,
    product_id,
    count(*)::INTEGER AS line_count,
    CASE
        WHEN count(DISTINCT unit_price) > 1 THEN 'price_conflict'
        WHEN count(DISTINCT [
            quantity, unit_price, discount_percentage, line_total, line_discounted_total
        ]::VARCHAR) = 1 THEN 'identical'
        ELSE 'split'
    END AS kind,
    sum(coalesce(quantity, 0))::BIGINT AS quantity,
    (sum(coalesce(quantity, 0)) - first(coalesce(quantity, 0) ORDER BY line_no))::BIGINT
        AS quantity_lost
FROM {{current_lines}}
GROUP BY cart_id, product_id
HAVING count(*) > 1
