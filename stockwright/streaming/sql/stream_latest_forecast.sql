SELECT category, rolling_mean_7, rolling_mean_30, forecasts.* EXCLUDE (category)
FROM ($latest_forecast) forecasts LEFT JOIN ($latest_scoring_rows) USING (category)
