-- Without the ids, whose values are free.
SELECT 'run-1' AS run_id, * EXCLUDE (severity), TIMESTAMPTZ '2025-01-01 00:00:00+00' AS rejected_at
FROM {{silver_violations}}
WHERE severity = 'reject'
