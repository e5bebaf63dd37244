-- A table "model_rows" with a row number, and its features as the list x.
SELECT *, row_number() OVER (ORDER BY category, order_date) AS row_id,
    [category_code, day_of_week, is_weekend, month, week_of_year, lag_1, lag_7, lag_14,
        rolling_mean_7, rolling_mean_30, avg_discount_rate, late_delivery_risk]::DOUBLE[] AS x
FROM model_rows
