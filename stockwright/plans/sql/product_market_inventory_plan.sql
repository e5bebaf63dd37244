WITH days AS (
    SELECT product_id, market, coalesce(sum(quantity), 0) AS quantity
    FROM ($timed_lines)
    WHERE product_id IS NOT NULL AND market IS NOT NULL AND order_date IS NOT NULL
    GROUP BY product_id, market, order_date
),
summary AS (
    SELECT product_id, market, count(*) AS observed_days,
        sum(quantity)::DOUBLE / count(*) AS m, stddev_samp(quantity) AS s
    FROM days
    GROUP BY product_id, market
)
SELECT * FROM ($default_plans)
