WITH arrivals AS (
    SELECT category, order_date, count(*) AS line_count,
        count(*) FILTER (loaded_at::DATE > order_date + 1) AS late_lines,
        max(loaded_at) AS last_loaded_at
    FROM ($timed_lines)
    GROUP BY category, order_date
)
SELECT * EXCLUDE (day_of_week) FROM ($daily_demand) JOIN arrivals USING (category, order_date)
