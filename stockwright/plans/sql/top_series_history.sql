SELECT category, order_date, quantity
FROM ($daily_demand) JOIN ($top_categories_by_lines) USING (category)
WHERE lines_rank = 1
