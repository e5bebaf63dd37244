WITH steps AS (
    SELECT *, lead(order_date) OVER (PARTITION BY category ORDER BY order_date) - order_date AS step
    FROM demand_history
)
SELECT category, count(*) AS observed_days,
    min(order_date) AS first_date,
    max(order_date) AS last_date,
    max(order_date) - min(order_date) + 1 - count(*) AS missing_days,
    coalesce(max(step) - 1, 0)::INT AS longest_gap,
    row_number() OVER (ORDER BY count(*) DESC, category) = 1 AS is_longest
FROM steps
GROUP BY category
