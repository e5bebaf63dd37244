WITH days AS (
    SELECT product_id, order_date, coalesce(sum(sales) FILTER (NOT isnan(sales)), 0) AS sales
    FROM ($timed_lines)
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY product_id, order_date
),
series AS (SELECT *, product_id AS series_key, sales AS target FROM days)
SELECT * FROM ($series_features)
