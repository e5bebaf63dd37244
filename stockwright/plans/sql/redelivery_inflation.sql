WITH current_lines AS ($order_lines_upsert),
sides AS (
    SELECT *, false AS is_current FROM ($timed_lines)
    UNION ALL
    SELECT *, true FROM (WITH order_lines AS (FROM current_lines) FROM ($timed_lines))
)
SELECT category,
    count(*) FILTER (NOT is_current) AS delivered_lines,
    count(*) FILTER (is_current) AS current_items,
    coalesce(sum(quantity) FILTER (NOT is_current), 0)::BIGINT AS delivered_quantity,
    coalesce(sum(quantity) FILTER (is_current), 0)::BIGINT AS current_quantity,
    100 * ((delivered_quantity - current_quantity) / nullif(current_quantity, 0)) AS inflation_pct
FROM sides
WHERE category IS NOT NULL AND order_time IS NOT NULL
GROUP BY category
