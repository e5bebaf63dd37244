WITH scored_pairs AS ($forecast_pairs)
SELECT * FROM ($weight_scores)
