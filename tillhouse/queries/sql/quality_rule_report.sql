WITH keyed AS (
    SELECT run_id, rule_name, target_table, severity, coalesce(found, []) AS current_keys
    FROM (SELECT *, unnest((SELECT list(run_id) FROM {{logged_runs}})) AS run_id FROM quality_rules)
    LEFT JOIN (
        SELECT run_id, rule_name, list(DISTINCT coalesce('=' || entity_key, '')) AS found
        FROM quality_check_log GROUP BY ALL
    ) USING (run_id, rule_name)
),
paired AS (
    SELECT
        *,
        coalesce(lag(current_keys) OVER (PARTITION BY rule_name ORDER BY run_id), [])
            AS earlier_keys,
        len(list_intersect(current_keys, earlier_keys)) AS lasting
    FROM keyed
)
SELECT
    run_id, rule_name, target_table, severity,
    len(current_keys) AS violations,
    len(current_keys) - lasting AS new_violations,
    len(earlier_keys) - lasting AS resolved,
    violations = 0 AS passed
FROM paired
