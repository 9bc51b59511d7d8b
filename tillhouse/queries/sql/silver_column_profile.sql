-- A row of nulls with weight 0 gives an empty table its profile too.
WITH cells AS (
    SELECT 'silver_products' AS table_name, *
    FROM (SELECT 1 AS n, COLUMNS(*)::VARCHAR FROM silver_products UNION ALL BY NAME SELECT 0 AS n)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (n))))
    UNION ALL
    SELECT 'silver_carts', *
    FROM (SELECT 1 AS n, COLUMNS(*)::VARCHAR FROM silver_carts UNION ALL BY NAME SELECT 0 AS n)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (n))))
    UNION ALL
    SELECT 'silver_cart_items', *
    FROM (SELECT 1 AS n, COLUMNS(*)::VARCHAR FROM silver_cart_items UNION ALL BY NAME SELECT 0 AS n)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (n))))
),
counted AS (
    SELECT
        * EXCLUDE (n),
        sum(n) AS times,
        CASE WHEN column_name NOT IN ('title', 'category', 'brand', 'sku', 'availability_status')
            THEN TRY_CAST(cell AS DECIMAL(22, 2))
        END AS number
    FROM cells
    GROUP BY ALL
)
SELECT
    table_name,
    column_name,
    sum(times)::BIGINT AS row_count,
    sum(if(cell IS NULL, times, 0))::BIGINT AS null_count,
    sum(if(regexp_full_match(cell, ' *'), times, 0))::BIGINT AS blank_count,
    count(cell) AS distinct_values,
    max(if(cell IS NULL, 0, times)) AS top_count,
    min(number) AS min_value,
    max(number) AS max_value
FROM counted
GROUP BY ALL
