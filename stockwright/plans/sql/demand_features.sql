WITH series AS (SELECT *, category AS series_key, quantity AS target FROM ($clean_history))
SELECT * FROM ($series_features)
