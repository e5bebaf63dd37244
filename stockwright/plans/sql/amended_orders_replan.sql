WITH current_lines AS ($order_lines_upsert),
days AS MATERIALIZED (WITH order_lines AS (FROM current_lines) FROM ($daily_demand_incremental)),
sizes AS (
    SELECT category, sum(line_count)::BIGINT AS item_count, count(*) AS observed_days,
        sum(quantity)::BIGINT AS total_quantity
    FROM days
    GROUP BY category
)
SELECT * FROM (
    WITH demand_history AS (FROM days)
    SELECT sizes.*, safety_stock, reorder_point, economic_order_quantity,
        plans.status AS plan_status, predicted_next_day_demand, last_date,
        forecasts.status AS forecast_status
    FROM sizes
    JOIN ($inventory_plan) plans USING (category)
    JOIN ($latest_forecast) forecasts USING (category)
)
