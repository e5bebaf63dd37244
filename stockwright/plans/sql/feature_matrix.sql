WITH kept AS (SELECT * FROM ($clean_history) WHERE quantity >= 15),
model_rows AS ($complete_model_rows)
SELECT category, order_date, x AS features, quantity::DOUBLE AS label FROM ($feature_vectors)
