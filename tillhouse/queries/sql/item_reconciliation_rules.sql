SELECT * EXCLUDE (target_table)
FROM {{silver_violations}}
WHERE rule_name IN ('items_reconciliation', 'items_quantity_matches_cart')
