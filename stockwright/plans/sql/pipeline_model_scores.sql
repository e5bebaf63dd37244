SELECT * FROM ($score_boosted)
