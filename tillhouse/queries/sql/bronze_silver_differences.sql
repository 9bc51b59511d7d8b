WITH compared AS (
    SELECT 'only_bronze' AS side, * FROM {{current_products}}
    UNION ALL BY NAME
    SELECT 'only_silver' AS side, * FROM silver_products
),
cells AS (
    SELECT
        product_id,
        name,
        if(count(*) = 2, 'different', min(side)) AS state,
        name IN ('price', 'source_updated_at', 'stock', 'title') AS due
    FROM {{product_cells}}
    GROUP BY product_id, name
    HAVING count(*) = 1 OR count(DISTINCT [cell]) = 2
)
SELECT
    product_id,
    state,
    if(state = 'different', concat(string_agg(name, ',' ORDER BY name) FILTER (due)), NULL)
        AS pending_columns,
    if(state = 'different', concat(string_agg(name, ',' ORDER BY name) FILTER (NOT due)), NULL)
        AS stale_columns
FROM cells
GROUP BY product_id, state
