WITH summary AS ($history_summary)
SELECT * EXCLUDE (observed_days, total_quantity) FROM ($default_plans)
