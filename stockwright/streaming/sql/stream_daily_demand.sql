SELECT * EXCLUDE (late_lines, last_loaded_at) FROM ($daily_demand_incremental)
