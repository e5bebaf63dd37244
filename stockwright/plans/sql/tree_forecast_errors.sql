SELECT if(grouping(category) = 1, 'all', 'category') AS scope, category,
    count(miss) AS scored_rows,
    100 * sum(miss) / nullif(sum(quantity) FILTER (miss IS NOT NULL), 0) AS wape,
    100 * avg(miss / greatest(abs(quantity), 2.220446049250313e-16)) AS mape,
    avg(miss) AS mae
FROM (SELECT *, abs(quantity - if(isnan(tree_pred), NULL, tree_pred)) AS miss FROM tree_forecasts)
GROUP BY ROLLUP (category)
