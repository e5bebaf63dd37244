WITH days AS (SELECT (isodow(order_date) - 1)::INT AS day_of_week, quantity FROM demand_history),
boxes AS (
    SELECT day_of_week, count(*) AS row_count, quantile_cont(quantity, 0.25) AS q1,
        quantile_cont(quantity, 0.5) AS q2, quantile_cont(quantity, 0.75) AS q3
    FROM days
    GROUP BY day_of_week
),
fenced AS (
    SELECT *, quantity BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM days JOIN boxes USING (day_of_week)
)
SELECT day_of_week, row_count, q1, q2, q3,
    min(quantity) FILTER (inside) AS whisker_low,
    max(quantity) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outliers
FROM fenced
GROUP BY ALL
