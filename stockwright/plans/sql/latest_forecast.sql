WITH model_rows AS ($latest_scoring_rows)
SELECT category,
    round_even(10 * prediction, 0) / 10 AS predicted_next_day_demand,
    quantity::DOUBLE AS last_actual_demand,
    order_date::VARCHAR AS last_date,
    CASE WHEN order_date IS NULL THEN 'insufficient_history'
        WHEN category NOT IN (SELECT category FROM saved_codes) THEN 'unseen_category'
        ELSE 'ok' END AS status
FROM ($list_categories) LEFT JOIN ($tree_predictions) USING (category)
