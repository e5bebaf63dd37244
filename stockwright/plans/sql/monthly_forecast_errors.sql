WITH scored AS (
    SELECT 'tree' AS model_name, category, order_date, quantity AS y, tree_pred AS yhat
    FROM tree_forecasts
    UNION ALL
    SELECT 'seasonal', category, ds, y, yhat FROM ($attach_actuals)
)
SELECT model_name, category, date_trunc('month', order_date)::DATE AS order_month,
    count(*) AS scored_rows,
    100 * sum(abs(y - yhat)) / nullif(sum(y), 0) AS wape,
    avg(abs(y - yhat)) AS mae,
    avg(yhat - y) AS bias
FROM scored
WHERE NOT isnan(yhat)
GROUP BY ALL
