SELECT DISTINCT category FROM demand_history
