SELECT (row_number() OVER (ORDER BY category, order_date))::INT AS row_no, *
FROM demand_history
QUALIFY row_no <= 5
