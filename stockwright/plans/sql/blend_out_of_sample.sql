WITH split AS (
    SELECT *,
        row_number() OVER (PARTITION BY category ORDER BY order_date)
            > 4 * (count(*) OVER (PARTITION BY category) - 1) // 5 + 1 AS is_test
    FROM ($forecast_pairs)
),
scored_pairs AS (SELECT * FROM split WHERE NOT is_test),
weighted AS (
    SELECT *, if(is_test, quantity, NULL) AS y FROM split LEFT JOIN ($best_weights) USING (category)
)
SELECT category, count(*) - count(y) AS fit_pairs, count(y) AS test_pairs, weight,
    100 * sum(abs(y - (weight * tree_pred + (1 - weight) * seasonal_pred))) / nullif(sum(y), 0)
        AS blend_wape,
    100 * sum(abs(y - tree_pred)) / nullif(sum(y), 0) AS tree_wape,
    100 * sum(abs(y - seasonal_pred)) / nullif(sum(y), 0) AS seasonal_wape
FROM weighted
GROUP BY category, weight
HAVING count(*) >= 2
