"""Data quality rules, the quality gate and the audit trail for the silver tables."""
