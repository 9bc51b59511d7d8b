WITH snapshots AS {{product_snapshots}},
times AS (
    SELECT run_id, source_updated_at FROM snapshots
    UNION ALL
    SELECT '', source_updated_at FROM silver_products
),
marks AS (
    SELECT run_id, (
        SELECT coalesce(max(source_updated_at), '-infinity')
        FROM times
        WHERE run_id < runs.run_id AND source_updated_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
    ) AS mark
    FROM (SELECT DISTINCT run_id FROM snapshots) AS runs
),
applied AS (
    SELECT * FROM silver_products
    UNION ALL BY NAME
    SELECT *
    FROM snapshots
    JOIN marks USING (run_id)
    QUALIFY (source_updated_at > mark AND source_updated_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00')
        OR (
            run_id = min(run_id) OVER (PARTITION BY product_id)
            AND product_id NOT IN (SELECT product_id FROM silver_products)
        )
)
SELECT
    product_id,
    last(title ORDER BY run_id NULLS FIRST) AS title,
    first(category ORDER BY run_id NULLS FIRST) AS category,
    last(price ORDER BY run_id NULLS FIRST) AS price,
    last(stock ORDER BY run_id NULLS FIRST) AS stock,
    last(source_updated_at ORDER BY run_id NULLS FIRST) AS source_updated_at,
    count(run_id)::INTEGER AS times_taken,
    max(run_id) AS last_run_id
FROM applied
GROUP BY product_id
