SELECT count(*) AS row_count,
    (SELECT count(*) FROM (DESCRIBE order_lines))::INT AS column_count,
    count(order_time) AS dated_rows,
    min(order_time) AS first_order_time,
    max(order_time) AS last_order_time,
    count(DISTINCT category) FILTER (order_time IS NOT NULL) AS categories
FROM ($timed_lines)
