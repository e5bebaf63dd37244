SELECT * FROM ($clean_history) WHERE category IN (SELECT category FROM saved_codes)
