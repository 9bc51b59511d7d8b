WITH runs AS {{logged_runs}},
islands AS (
    SELECT *, run_no - row_number() OVER (
        PARTITION BY target_table, rule_name, entity_key ORDER BY run_no
    ) AS island
    FROM (SELECT DISTINCT target_table, rule_name, entity_key, run_id FROM quality_check_log)
    JOIN runs USING (run_id)
)
SELECT
    target_table, rule_name, entity_key,
    row_number() OVER (PARTITION BY target_table, rule_name, entity_key ORDER BY island)::INTEGER
        AS episode_no,
    min(run_id) AS first_run_id,
    max(run_id) AS last_run_id,
    count(*)::INTEGER AS runs,
    max(run_id) = (SELECT max(run_id) FROM runs) AS still_open
FROM islands
GROUP BY target_table, rule_name, entity_key, island
