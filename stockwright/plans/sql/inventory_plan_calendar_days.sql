WITH summary AS (
    SELECT category, count(*) FILTER (NOT is_filled) AS observed_days, count(*) AS calendar_days,
        sum(quantity)::DOUBLE / count(*) AS m, stddev_samp(quantity) AS s
    FROM ($calendar_days)
    GROUP BY category
)
SELECT * EXCLUDE (lead_time_days, service_level) FROM ($default_plans)
