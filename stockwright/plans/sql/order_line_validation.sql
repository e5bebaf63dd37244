WITH counts AS (
    SELECT count(*) AS total_rows,
        count(*) FILTER (order_ts IS NULL OR order_ts = '') AS missing_time,
        count(*) FILTER (order_ts <> '' AND order_time IS NULL) AS malformed_time,
        count(*) FILTER (category IS NULL) AS missing_category,
        count(*) FILTER (quantity IS NULL) AS missing_quantity,
        count(*) FILTER (quantity <= 0) AS nonpositive_quantity,
        count(*) FILTER (sales IS NULL OR isnan(sales)) AS missing_sales,
        count(*) FILTER (discount_rate IS NULL OR isnan(discount_rate)) AS missing_discount,
        count(*) FILTER (coalesce(late_delivery_risk, -1) NOT IN (0, 1)) AS bad_late_flag,
        count(*) - count(DISTINCT order_item_id) AS repeated_item
    FROM ($timed_lines)
)
SELECT check_name, failed_rows, total_rows,
    check_name IN ('missing_time', 'malformed_time', 'missing_category') AS rejects
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE total_rows) INTO NAME check_name VALUE failed_rows)
