SELECT *, count(*) OVER same_entry AS copies
FROM quality_check_log
WINDOW same_entry AS (PARTITION BY run_id, target_table, rule_name, severity, entity_key, details)
QUALIFY id = min(id) OVER same_entry
