WITH split AS ($split_per_series),
holdout AS (
    SELECT f.category, quantity, lag_1, lag_7, rolling_mean_7, rolling_mean_30,
        (SELECT avg(y) FROM split t WHERE t.category = f.category AND NOT t.is_test) AS train_mean
    FROM ($demand_features) f JOIN split ON f.category = split.category AND order_date = ds
    WHERE is_test AND rolling_mean_30 IS NOT NULL
)
SELECT category, baseline, count(*) AS scored_rows,
    100 * sum(abs(quantity - forecast)) / nullif(sum(quantity), 0) AS wape,
    avg(abs(quantity - forecast)) AS mae
FROM (UNPIVOT holdout ON COLUMNS(* EXCLUDE (category, quantity)) INTO NAME baseline VALUE forecast)
GROUP BY category, baseline
