WITH forecasts AS (
    UNPIVOT (
        SELECT category, quantity, tree_pred AS tree, seasonal_pred AS seasonal,
            0.2 * tree_pred + 0.8 * seasonal_pred AS fixed_blend, blend_pred AS best_blend
        FROM ($blended_forecast)
    ) ON tree, seasonal, fixed_blend, best_blend INTO NAME model_name VALUE forecast
)
SELECT model_name, count(DISTINCT category) AS categories, count(forecast) AS pairs,
    100 * sum(abs(quantity - forecast)) / nullif(sum(quantity), 0) AS wape,
    avg(abs(quantity - forecast)) AS mae
FROM (SELECT unnest(['tree', 'seasonal', 'fixed_blend', 'best_blend']) AS model_name)
LEFT JOIN forecasts USING (model_name)
GROUP BY model_name
