WITH holdout AS (WITH model_rows AS ($scoring_table) SELECT * FROM ($date_split) WHERE is_test),
staged AS (
    WITH model_rows AS (FROM holdout)
    SELECT tree_id,
        quantity - sum(leaf_value) OVER (PARTITION BY category, order_date ORDER BY tree_id) AS miss
    FROM ($reached_leaves)
),
curve AS (
    SELECT (row_number() OVER (ORDER BY tree_id))::INT AS trees_used,
        sqrt(favg(miss * miss)) AS rmse
    FROM staged
    GROUP BY tree_id
),
improvements AS (
    SELECT trees_used, lead(trees_used) OVER (ORDER BY trees_used) AS next_improvement
    FROM curve
    WHERE NOT EXISTS (FROM curve e WHERE e.trees_used < curve.trees_used AND e.rmse <= curve.rmse)
),
best AS (
    SELECT min(trees_used)
    FROM improvements
    WHERE coalesce(next_improvement > trees_used + 30, true)
)
SELECT *, trees_used <= (FROM best) + 30 AS is_reached, trees_used = (FROM best) AS is_best
FROM curve
