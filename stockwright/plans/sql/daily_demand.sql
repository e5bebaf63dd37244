SELECT category, order_date,
    coalesce(sum(quantity), 0)::BIGINT AS quantity,
    coalesce(sum(sales) FILTER (NOT isnan(sales)), 0) AS sales,
    avg(discount_rate) FILTER (NOT isnan(discount_rate)) AS avg_discount_rate,
    avg(late_delivery_risk) AS late_delivery_risk,
    (isodow(order_date) - 1)::INT AS day_of_week
FROM ($timed_lines)
WHERE category IS NOT NULL AND order_date IS NOT NULL
GROUP BY category, order_date
