WITH matched AS (
    SELECT f.category, ds, quantity AS y, if(NOT isnan(yhat), greatest(yhat, 0), NULL) AS yhat
    FROM seasonal_forecasts f JOIN demand_history h ON f.category = h.category AND ds = order_date
)
SELECT *, 100 * abs(y - yhat) / nullif(y, 0) AS abs_pct_error FROM matched
