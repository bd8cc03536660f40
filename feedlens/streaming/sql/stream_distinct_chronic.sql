SELECT DISTINCT * EXCLUDE (run_id, src_pos) FROM chronic_records
