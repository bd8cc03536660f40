SELECT DISTINCT * FROM deaths_records
QUALIFY dense_rank() OVER (PARTITION BY run_id ORDER BY src_pos) <= 5000
