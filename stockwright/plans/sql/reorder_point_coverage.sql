WITH split AS ($split_per_series),
plans AS (
    WITH demand_history AS (SELECT category, y AS quantity FROM split WHERE NOT is_test)
    SELECT category, reorder_point FROM ($inventory_plan) WHERE status = 'ok'
),
windows AS (
    SELECT category, sum(quantity) OVER week AS demand
    FROM ($calendar_days) JOIN (SELECT DISTINCT category, train_end FROM split) USING (category)
    WHERE order_date > train_end
    WINDOW week AS (
        PARTITION BY category ORDER BY order_date ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING
    )
    QUALIFY count(*) OVER week = 7
)
SELECT category, reorder_point, count(demand) AS window_count,
    count(*) FILTER (demand <= reorder_point) AS covered_windows,
    avg((demand <= reorder_point)::INT) AS coverage,
    max(demand)::BIGINT AS peak_demand
FROM plans LEFT JOIN windows USING (category)
GROUP BY category, reorder_point
