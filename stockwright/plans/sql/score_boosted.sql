WITH model_rows AS ($scoring_table)
SELECT * FROM ($tree_predictions)
