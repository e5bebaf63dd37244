WITH names AS (
    SELECT category FROM demand_history
    UNION SELECT category FROM forecast_requests
    UNION SELECT category FROM plan_requests
),
counts AS (
    SELECT category,
        (SELECT count(DISTINCT request_id) FROM forecast_requests WHERE category = names.category)
        + (SELECT count(DISTINCT request_id) FROM plan_requests WHERE category = names.category)
            AS requests,
        (SELECT count(*) FROM demand_history WHERE category = names.category) AS observed_days
    FROM names
    WHERE category IS NOT NULL
)
SELECT *,
    CASE WHEN observed_days = 0 THEN 'not_found'
        WHEN observed_days < 10 THEN 'insufficient_history' ELSE 'ok' END AS plan_status,
    CASE WHEN observed_days = 0 THEN 'not_found'
        WHEN observed_days < 31 THEN 'insufficient_history' ELSE 'ok' END AS forecast_status,
    CASE WHEN category NOT IN (SELECT category FROM tree_forecasts) THEN 'not_found'
        WHEN category NOT IN (SELECT category FROM ($forecast_pairs)) THEN 'no_overlap'
        ELSE 'ok' END AS blend_status
FROM counts
