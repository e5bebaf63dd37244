SELECT category, count(*) AS scored_rows, max(ds) AS last_scored_date,
    100 * sum(abs(y - yhat)) / nullif(sum(y), 0) AS wape,
    avg(abs(y - yhat)) AS mae
FROM ($attach_actuals)
WHERE yhat IS NOT NULL
GROUP BY category
