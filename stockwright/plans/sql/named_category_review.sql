WITH names AS (
    SELECT DISTINCT category, coalesce(status, 'not_found') AS status, best_weight
    FROM saved_codes LEFT JOIN ($blend_report) USING (category)
),
demand AS (
    SELECT category, date_trunc('month', order_date)::DATE AS order_month,
        count(*) AS observed_days, avg(quantity) AS mean_quantity
    FROM demand_history
    GROUP BY ALL
),
errors AS (
    SELECT category, date_trunc('month', order_date)::DATE AS order_month, count(*) AS pairs,
        100 * sum(abs(quantity - tree_pred)) / nullif(sum(quantity), 0) AS tree_wape,
        100 * sum(abs(quantity - seasonal_pred)) / nullif(sum(quantity), 0) AS seasonal_wape,
        100 * sum(abs(quantity - (best_weight * tree_pred + (1 - best_weight) * seasonal_pred)))
            / nullif(sum(quantity), 0) AS blend_wape
    FROM ($forecast_pairs) JOIN names USING (category)
    GROUP BY ALL
)
SELECT category, order_month, status, best_weight, coalesce(observed_days, 0) AS observed_days,
    mean_quantity, coalesce(pairs, 0) AS pairs, tree_wape, seasonal_wape, blend_wape
FROM names LEFT JOIN (FROM demand FULL JOIN errors USING (category, order_month)) USING (category)
