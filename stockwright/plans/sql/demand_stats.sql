SELECT category, count(*) AS observed_days, avg(quantity) AS mean_quantity,
    stddev_samp(quantity) AS std_quantity, 365 * avg(quantity) AS annual_demand
FROM ($daily_demand)
GROUP BY category
