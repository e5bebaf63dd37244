-- The features of a table "series" with the columns series_key, order_date and target.
SELECT * EXCLUDE (series_key, target),
    year(order_date)::INT AS year,
    month(order_date)::INT AS month,
    day(order_date)::INT AS day,
    (isodow(order_date) - 1)::INT AS day_of_week,
    week(order_date)::INT AS week_of_year,
    (isodow(order_date) >= 6)::INT AS is_weekend,
    (lag(target, 1) OVER by_date)::DOUBLE AS lag_1,
    (lag(target, 7) OVER by_date)::DOUBLE AS lag_7,
    (lag(target, 14) OVER by_date)::DOUBLE AS lag_14,
    (lag(target, 30) OVER by_date)::DOUBLE AS lag_30,
    CASE WHEN row_number() OVER by_date > 7
        THEN sum(target) OVER (by_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) / 7
    END AS rolling_mean_7,
    CASE WHEN row_number() OVER by_date > 30
        THEN sum(target) OVER (by_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) / 30
    END AS rolling_mean_30
FROM series
WINDOW by_date AS (PARTITION BY series_key ORDER BY order_date)
