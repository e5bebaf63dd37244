WITH series AS (SELECT *, category AS series_key, quantity AS target FROM ($calendar_days))
SELECT * EXCLUDE (year, month, day, day_of_week, week_of_year, is_weekend) FROM ($series_features)
