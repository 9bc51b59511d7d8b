WITH counted AS (
    SELECT entity, run_id, count(record_id) AS records
    FROM (SELECT DISTINCT unnest(['products', 'carts']) AS entity, run_id FROM feed_payloads)
    LEFT JOIN {{landed_elements}} USING (entity, run_id)
    GROUP BY ALL
)
SELECT
    *,
    lag(records) OVER (PARTITION BY entity ORDER BY run_id) AS previous_records,
    abs(records - previous_records) / nullif(previous_records, 0) AS drift,
    CASE WHEN records = 0 THEN 'empty' WHEN drift > 0.5 THEN 'drift' ELSE 'passed' END AS verdict
FROM counted
