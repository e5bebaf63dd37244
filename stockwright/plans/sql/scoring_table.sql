SELECT category, order_date, quantity, coalesce(category_code, -1) AS category_code,
    day_of_week, is_weekend, month, week_of_year, lag_1, lag_7, lag_14,
    rolling_mean_7, rolling_mean_30,
    coalesce(avg_discount_rate, 0) AS avg_discount_rate,
    coalesce(late_delivery_risk, 0) AS late_delivery_risk
FROM ($demand_features) LEFT JOIN saved_codes USING (category)
WHERE rolling_mean_30 IS NOT NULL
