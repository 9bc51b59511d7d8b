-- The gate of `products`, `carts` and `items`, apart for each value of `stage` in `stages`.
WITH sizes AS (
    SELECT *
    FROM (
        SELECT
            stage,
            (SELECT count(*) FROM products WHERE stage = stages.stage) AS silver_products,
            (SELECT count(*) FROM carts WHERE stage = stages.stage) AS silver_carts,
            (SELECT count(*) FROM items WHERE stage = stages.stage) AS silver_cart_items
        FROM stages
    ) UNPIVOT (total_rows FOR target_table IN (COLUMNS('^silver_')))
)
SELECT
    stage,
    target_table,
    total_rows,
    count(*) FILTER (severity = 'blocking') AS blocking,
    coalesce(
        string_agg(DISTINCT rule_name, ', ' ORDER BY rule_name) FILTER (severity = 'blocking'), ''
    ) AS blocking_rules,
    count(*) FILTER (severity = 'reject') AS rejets,
    count(*) FILTER (severity = 'warning') AS avertissements,
    coalesce((20000 * rejets + total_rows) // nullif(2 * total_rows, 0) * 0.0001, 0)::DECIMAL(10, 4)
        AS taux_rejet,
    CASE
        WHEN blocking > 0 THEN 'blocked'
        WHEN 20 * rejets > total_rows THEN 'over_threshold'
        ELSE 'passed'
    END AS verdict
FROM sizes
LEFT JOIN {{violations}} USING (stage, target_table)
GROUP BY stage, target_table, total_rows
