SELECT category, count(*) AS line_count,
    (row_number() OVER (ORDER BY count(*) DESC, category))::INT AS lines_rank
FROM ($timed_lines)
WHERE category IS NOT NULL AND order_time IS NOT NULL
GROUP BY category
QUALIFY lines_rank <= 10
