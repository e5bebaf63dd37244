-- The 80/20 split in time of a table "model_rows".
WITH cutoff AS (
    SELECT quantile_cont(order_date - DATE '1970-01-01', 0.8) AS days FROM model_rows
),
marked AS (
    SELECT *, order_date - DATE '1970-01-01' > (SELECT days FROM cutoff) AS is_test FROM model_rows
)
SELECT * EXCLUDE (is_test), max(order_date) FILTER (NOT is_test) OVER () AS train_end, is_test
FROM marked
