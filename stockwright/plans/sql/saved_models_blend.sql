SELECT t.category, order_date, quantity, prediction AS tree_pred, yhat_clipped AS seasonal_pred,
    0.2 * prediction + 0.8 * yhat_clipped AS blend_pred
FROM ($score_boosted) t JOIN ($score_seasonal) s ON t.category = s.category AND order_date = ds
