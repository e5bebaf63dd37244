WITH marked AS (
    SELECT category, order_date AS ds, quantity AS y,
        order_date - DATE '1970-01-01'
            > quantile_cont(order_date - DATE '1970-01-01', 0.8) OVER (PARTITION BY category)
            AS is_test
    FROM demand_history
)
SELECT category, ds, y,
    max(ds) FILTER (NOT is_test) OVER (PARTITION BY category) AS train_end, is_test
FROM marked
