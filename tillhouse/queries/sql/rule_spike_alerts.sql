SELECT
    run_id,
    rule_name,
    count(found.run_id) AS violations,
    avg(count(found.run_id)) OVER (
        PARTITION BY rule_name ORDER BY run_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    ) AS baseline
FROM (
    SELECT rule_name, unnest((SELECT list(run_id) FROM {{logged_runs}})) AS run_id
    FROM (SELECT DISTINCT rule_name FROM quality_check_log)
)
LEFT JOIN (SELECT DISTINCT run_id, rule_name, entity_key FROM quality_check_log) AS found
    USING (run_id, rule_name)
GROUP BY run_id, rule_name
QUALIFY violations >= 10 AND violations > 2 * baseline
