-- Each category's last scoring row.
SELECT * FROM ($scoring_table) QUALIFY order_date = max(order_date) OVER (PARTITION BY category)
