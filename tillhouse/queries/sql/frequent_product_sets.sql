WITH RECURSIVE held AS (
    SELECT cart_id, [product_id] AS members, count(*) OVER (PARTITION BY product_id) AS carts
    FROM silver_cart_items
    UNION ALL
    SELECT cart_id, members || [product_id], count(*) OVER (PARTITION BY members, product_id)
    FROM held
    JOIN silver_cart_items USING (cart_id)
    WHERE carts >= 10 AND len(members) < 4 AND product_id > members[-1]
)
SELECT DISTINCT array_to_string(members, ',') AS products, len(members)::INTEGER AS set_size, carts
FROM held
WHERE carts >= 10 AND len(members) > 1
