-- Every day from each category's first to its last, with quantity 0 where it has no row.
WITH days AS (
    SELECT category,
        min(order_date) + unnest(range(max(order_date) - min(order_date) + 1))::INT AS order_date
    FROM demand_history
    GROUP BY category
)
SELECT category, order_date, coalesce(h.quantity, 0) AS quantity, h.quantity IS NULL AS is_filled
FROM days LEFT JOIN demand_history h USING (category, order_date)
