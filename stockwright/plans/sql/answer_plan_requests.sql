WITH terms AS (
    SELECT DISTINCT request_id, category, observed_days, m, s,
        coalesce(lead_time_days, 7) AS lead_time_days,
        coalesce(if(isnan(service_level), NULL, service_level), 0.95) AS service_level,
        coalesce(if(isnan(order_cost), NULL, order_cost), 50) AS order_cost,
        coalesce(if(isnan(holding_cost_per_unit), NULL, holding_cost_per_unit), 2) AS holding_cost
    FROM plan_requests LEFT JOIN ($history_summary) USING (category)
)
SELECT * EXCLUDE (observed_days) FROM ($plans_on_terms)
