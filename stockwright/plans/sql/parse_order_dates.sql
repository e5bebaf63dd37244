SELECT order_item_id, category, order_time, order_date,
    date_trunc('month', order_date)::DATE AS order_month
FROM ($timed_lines)
WHERE order_time IS NOT NULL
