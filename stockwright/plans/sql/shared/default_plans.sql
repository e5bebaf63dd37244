-- A plan on the default terms for each row of "summary", which has observed_days, m and s.
WITH terms AS (
    SELECT *, 7 AS lead_time_days, 0.95::DOUBLE AS service_level,
        50 AS order_cost, 2 AS holding_cost
    FROM summary
)
SELECT * FROM ($plans_on_terms)
