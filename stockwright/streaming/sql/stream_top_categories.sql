WITH current_lines AS ($order_lines_upsert)
SELECT category, count(*) AS item_count, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    (row_number() OVER (ORDER BY total_quantity DESC, category))::INT AS units_rank
FROM (WITH order_lines AS (FROM current_lines) FROM ($timed_lines))
WHERE category IS NOT NULL AND order_time IS NOT NULL
GROUP BY category
QUALIFY units_rank <= 15
