WITH model_rows AS (SELECT category, order_date, quantity FROM ($training_table))
SELECT * FROM ($date_split)
