-- A plan for each row of "terms", which has observed_days, m, s and the four supply terms.
WITH judged AS (
    SELECT *,
        (CASE service_level WHEN 0.90 THEN 1.28 WHEN 0.97 THEN 1.88 WHEN 0.99 THEN 2.33
            ELSE 1.65 END)::DOUBLE AS z,
        CASE WHEN observed_days IS NULL THEN 'not_found'
            WHEN observed_days < 10 THEN 'insufficient_history'
            WHEN lead_time_days < 0 OR order_cost < 0 THEN 'invalid_parameters'
            ELSE 'ok' END AS status
    FROM terms
)
SELECT * EXCLUDE (m, s, lead_time_days, service_level, order_cost, holding_cost, z, status),
    if(status = 'ok', round_even(10 * m, 0) / 10, NULL) AS avg_daily_demand,
    if(status = 'ok', round_even(10 * round(s, 10), 0) / 10, NULL) AS demand_std,
    lead_time_days,
    service_level,
    if(status = 'ok', round_even(10 * round(z * s * sqrt(lead_time_days), 10), 0) / 10, NULL)
        AS safety_stock,
    round_even(10 * (m * lead_time_days + safety_stock), 0) / 10 AS reorder_point,
    if(status = 'ok' AND m >= 0 AND holding_cost > 0,
        round_even(10 * sqrt(2 * (365 * m) * order_cost / holding_cost), 0) / 10, NULL)
        AS economic_order_quantity,
    if(status = 'ok', round_even(365 * m, 0), NULL) AS annual_demand_estimate,
    status
FROM judged
