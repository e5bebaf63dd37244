SELECT category, units_rank, plans.* EXCLUDE (category)
FROM ($inventory_plan) plans JOIN ($category_totals) USING (category)
WHERE is_top
