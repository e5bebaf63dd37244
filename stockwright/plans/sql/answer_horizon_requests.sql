WITH asked AS (
    SELECT DISTINCT request_id, category, coalesce(horizon_days, 7) AS horizon,
        CASE WHEN start_date IS NULL THEN 'not_found'
            WHEN horizon NOT BETWEEN 1 AND 365 THEN 'invalid_parameters'
            ELSE 'ok' END AS status,
        if(status = 'ok', requested_at::DATE + 1, NULL) AS first_date
    FROM forecast_requests LEFT JOIN seasonal_models USING (category)
),
days AS (
    SELECT request_id, category, first_date + unnest(range(horizon))::INT AS ds
    FROM asked
    WHERE status = 'ok'
),
totals AS (
    SELECT request_id, sum(greatest(yhat, 0)) AS total_demand
    FROM ($seasonal_values)
    GROUP BY request_id
)
SELECT request_id, category, horizon AS horizon_days, first_date, total_demand, status
FROM asked LEFT JOIN totals USING (request_id)
