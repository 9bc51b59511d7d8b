SELECT
    product_id,
    row_number() OVER best_first AS rang,
    ca_net::DECIMAL(22, 2) AS ca_net,
    sum(ca_net) OVER best_first::DECIMAL(22, 2) AS cumulative_net,
    CASE
        WHEN cumulative_net - ca_net < 0.80 * sum(ca_net) OVER () THEN 'A'
        WHEN cumulative_net - ca_net < 0.95 * sum(ca_net) OVER () THEN 'B'
        ELSE 'C'
    END AS revenue_class
FROM {{sales_by_product}}
WHERE ca_net > 0
WINDOW best_first AS (ORDER BY ca_net DESC, product_id)
