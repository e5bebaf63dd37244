SELECT category, date_trunc('month', order_date)::DATE AS order_month,
    count(*) AS observed_days, avg(h.quantity) AS mean_quantity,
    count(t.quantity) AS training_days, avg(t.quantity) AS training_mean_quantity
FROM demand_history h LEFT JOIN ($training_table) t USING (category, order_date)
GROUP BY ALL
