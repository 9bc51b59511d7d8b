SELECT * EXCLUDE (target_table)
FROM {{silver_violations}}
WHERE rule_name IN (
    'items_domain_valid', 'items_line_total_consistent', 'items_discounted_le_total'
)
