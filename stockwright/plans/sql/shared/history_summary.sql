-- Count, total, mean m and sample standard deviation s of each category's daily quantity.
SELECT category, count(*) AS observed_days, sum(quantity) AS total_quantity,
    sum(quantity)::DOUBLE / count(*) AS m, stddev_samp(quantity) AS s
FROM demand_history
GROUP BY category
