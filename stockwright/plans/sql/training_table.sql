WITH kept AS (
    SELECT * FROM ($clean_history)
    WHERE quantity >= 15 AND category IN (SELECT category FROM ($category_totals) WHERE is_top)
)
SELECT * FROM ($complete_model_rows)
