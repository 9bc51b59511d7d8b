WITH compared AS (SELECT run_id AS side, * FROM {{product_snapshots}}),
shares AS (
    SELECT
        side AS run_id,
        name AS column_name,
        count(*) AS products,
        count(*) - count(cell) AS missing,
        ((2000 * missing + products) // (2 * products) * 0.1)::DECIMAL(4, 1) AS missing_pct
    FROM {{product_cells}}
    WHERE name NOT IN ('title', 'category', 'price')
    GROUP BY side, name
)
SELECT
    *,
    lag(missing_pct) OVER (PARTITION BY column_name ORDER BY run_id) AS previous_pct,
    coalesce(missing_pct > previous_pct + 10, false) AS warning
FROM shares
