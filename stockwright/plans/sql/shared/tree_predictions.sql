-- The saved trees' prediction for each row of "model_rows".
SELECT category, order_date, quantity, sum(leaf_value) AS prediction
FROM ($reached_leaves)
GROUP BY ALL
