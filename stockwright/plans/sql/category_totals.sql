SELECT category, sum(quantity)::BIGINT AS total_quantity,
    (row_number() OVER (ORDER BY sum(quantity) DESC, category))::INT AS units_rank,
    units_rank <= 15 AS is_top,
    count(*) FILTER (quantity >= 15) AS volume_days,
    count(*) FILTER (quantity < 15) AS quiet_days
FROM demand_history
GROUP BY category
