WITH history AS ($clean_history),
rolled_up AS (SELECT * EXCLUDE (day_of_week) FROM ($daily_demand))
SELECT *, 'kept' AS origin FROM history ANTI JOIN rolled_up USING (category, order_date)
UNION ALL
SELECT *, 'replaced' FROM rolled_up SEMI JOIN history USING (category, order_date)
UNION ALL
SELECT *, 'inserted' FROM rolled_up ANTI JOIN history USING (category, order_date)
