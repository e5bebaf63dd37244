-- The daily table with NaN as null.
SELECT category, order_date, quantity,
    if(isnan(sales), NULL, sales) AS sales,
    if(isnan(avg_discount_rate), NULL, avg_discount_rate) AS avg_discount_rate,
    if(isnan(late_delivery_risk), NULL, late_delivery_risk) AS late_delivery_risk
FROM demand_history
