-- The days on which a category has both forecasts.
SELECT t.category, order_date, quantity, tree_pred, greatest(yhat, 0) AS seasonal_pred
FROM tree_forecasts t JOIN seasonal_forecasts s ON t.category = s.category AND order_date = ds
WHERE NOT isnan(tree_pred) AND NOT isnan(yhat)
