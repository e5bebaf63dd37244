WITH merged AS ($daily_demand_upsert)
SELECT * FROM (
    WITH demand_history AS (FROM merged)
    SELECT category, units_rank, avg_daily_demand, safety_stock, reorder_point,
        economic_order_quantity, plans.status AS plan_status,
        predicted_next_day_demand, last_actual_demand, last_date,
        forecasts.status AS forecast_status
    FROM ($top_inventory_plan) plans JOIN ($latest_forecast) forecasts USING (category)
)
