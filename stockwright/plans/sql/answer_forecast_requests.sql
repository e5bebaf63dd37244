SELECT * REPLACE (coalesce(status, 'not_found') AS status)
FROM (SELECT DISTINCT request_id, category FROM forecast_requests)
LEFT JOIN ($latest_forecast) USING (category)
