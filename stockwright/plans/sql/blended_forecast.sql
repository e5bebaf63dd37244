WITH scored_pairs AS ($forecast_pairs)
SELECT scored_pairs.*, weight, weight * tree_pred + (1 - weight) * seasonal_pred AS blend_pred
FROM scored_pairs JOIN ($best_weights) USING (category)
