WITH compared AS (SELECT run_id AS side, * FROM {{product_snapshots}}),
cells AS {{product_cells}},
runs AS (SELECT side, lead(side) OVER (ORDER BY side) AS next_side FROM compared GROUP BY side),
carried AS (
    SELECT next_side AS side, product_id, name, cell, true AS present
    FROM cells JOIN runs USING (side) WHERE next_side IS NOT NULL
),
changes AS (
    SELECT
        side AS run_id,
        product_id,
        if(o.present, if(n.present, 'update', 'delete'), 'insert') AS action,
        string_agg(name, ',' ORDER BY name)
            FILTER (o.present AND n.present AND o.cell IS DISTINCT FROM n.cell) AS changed_columns,
        max(o.cell) FILTER (name = 'price')::DECIMAL(10, 2) AS old_price,
        max(n.cell) FILTER (name = 'price')::DECIMAL(10, 2) AS new_price
    FROM carried AS o
    FULL JOIN (SELECT *, true AS present FROM cells) AS n USING (side, product_id, name)
    GROUP BY 1, 2, 3
)
SELECT * FROM changes WHERE action != 'update' OR changed_columns IS NOT NULL
