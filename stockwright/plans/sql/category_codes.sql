SELECT category, (row_number() OVER (ORDER BY category) - 1)::INT AS category_code,
    coalesce(saved_codes.category_code, -1) AS saved_code
FROM ($list_categories) LEFT JOIN saved_codes USING (category)
