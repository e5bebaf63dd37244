WITH summary AS (
    SELECT category, count(*) AS pairs, count(*) AS observed_days,
        avg(blend_pred) AS m, stddev_samp(quantity - blend_pred) AS s
    FROM ($blended_forecast)
    GROUP BY category
)
SELECT * EXCLUDE (observed_days, lead_time_days, service_level) FROM ($default_plans)
