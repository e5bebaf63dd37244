WITH days AS (SELECT category, order_date AS ds, quantity AS y FROM demand_history)
SELECT *, greatest(yhat, 0) AS yhat_clipped FROM ($seasonal_values)
