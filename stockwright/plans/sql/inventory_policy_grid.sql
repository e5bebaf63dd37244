WITH levels AS (
    SELECT *, unnest([0.90, 0.95, 0.97, 0.99]::DOUBLE[]) AS service_level,
        unnest([1.28, 1.65, 1.88, 2.33]::DOUBLE[]) AS factor
    FROM ($history_summary)
    WHERE observed_days >= 10
),
terms AS (
    SELECT *, unnest([3, 7, 14, 30]) AS lead_time_days, 50 AS order_cost, 2 AS holding_cost
    FROM levels
)
SELECT category, service_level, lead_time_days, factor AS z, safety_stock, reorder_point
FROM ($plans_on_terms)
