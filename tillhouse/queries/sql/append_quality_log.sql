-- Without the ids, which are free for new entries.
SELECT * EXCLUDE (id) FROM quality_check_log WHERE run_id != 'run-1'
UNION ALL
SELECT 'run-1', *, TIMESTAMPTZ '2025-01-01 00:00:00+00' FROM {{silver_violations}}
