WITH new_days AS (
    SELECT category, order_date, quantity
    FROM ($daily_demand)
    LEFT JOIN (SELECT category, max(order_date) AS last_date FROM demand_history GROUP BY category)
        USING (category)
    WHERE last_date IS NULL OR order_date > last_date
),
series AS (
    SELECT *, category AS series_key, quantity AS target
    FROM (SELECT category, order_date, quantity FROM demand_history UNION ALL FROM new_days)
)
SELECT * FROM ($series_features) SEMI JOIN new_days USING (category, order_date)
