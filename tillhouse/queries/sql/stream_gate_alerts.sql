SELECT
    run_id,
    target_table,
    count(DISTINCT [rule_name, entity_key]) AS violations,
    string_agg(DISTINCT rule_name, ', ' ORDER BY rule_name) AS blocking_rules,
    min(checked_at) AS first_seen_at,
    max(checked_at) AS last_seen_at
FROM quality_check_log
WHERE severity = 'blocking'
GROUP BY ALL
