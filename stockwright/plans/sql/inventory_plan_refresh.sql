WITH starting AS ($inventory_plan),
merged AS ($daily_demand_upsert),
refreshed AS (WITH demand_history AS (FROM merged) FROM ($inventory_plan))
SELECT category,
    s.reorder_point AS old_reorder_point,
    r.reorder_point,
    s.economic_order_quantity AS old_economic_order_quantity,
    r.economic_order_quantity,
    r.status,
    CASE WHEN s.status IS NULL THEN 'added'
        WHEN s.reorder_point IS NOT DISTINCT FROM r.reorder_point
            AND s.economic_order_quantity IS NOT DISTINCT FROM r.economic_order_quantity
        THEN 'unchanged'
        ELSE 'changed' END AS change_kind
FROM refreshed r LEFT JOIN starting s USING (category)
