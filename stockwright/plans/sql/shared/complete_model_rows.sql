-- Model rows, with codes of their own, from a daily table "kept".
WITH series AS (SELECT *, category AS series_key, quantity AS target FROM kept),
coded AS (
    SELECT category, order_date, quantity,
        (dense_rank() OVER (ORDER BY category) - 1)::INT AS category_code,
        day_of_week, is_weekend, month, week_of_year, lag_1, lag_7, lag_14,
        rolling_mean_7, rolling_mean_30, avg_discount_rate, late_delivery_risk
    FROM ($series_features)
)
SELECT * FROM coded WHERE COLUMNS(*) IS NOT NULL
