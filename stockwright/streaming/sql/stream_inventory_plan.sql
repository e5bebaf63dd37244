WITH summary AS ($history_summary)
SELECT * EXCLUDE (total_quantity) FROM ($default_plans)
