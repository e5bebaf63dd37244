WITH months AS (
    SELECT DISTINCT category, date_trunc('month', order_date)::DATE AS plan_month
    FROM demand_history
),
summary AS (
    SELECT category, plan_month, count(*) AS observed_days,
        sum(quantity)::DOUBLE / count(*) AS m, stddev_samp(quantity) AS s
    FROM months JOIN demand_history USING (category)
    WHERE order_date <= last_day(plan_month)
    GROUP BY category, plan_month
)
SELECT * EXCLUDE (lead_time_days, service_level) FROM ($default_plans)
