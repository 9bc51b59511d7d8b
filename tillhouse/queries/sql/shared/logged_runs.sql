SELECT run_id, row_number() OVER (ORDER BY run_id) AS run_no FROM quality_check_log GROUP BY run_id
