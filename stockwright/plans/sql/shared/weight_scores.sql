-- The errors of each weight on a table "scored_pairs".
WITH misses AS (
    SELECT *, abs(quantity - (weight * tree_pred + (1 - weight) * seasonal_pred)) AS miss
    FROM (SELECT *, unnest(range(8)) / 10 AS weight FROM scored_pairs)
)
SELECT category, weight, count(*) AS pairs,
    100 * sum(miss) / nullif(sum(quantity), 0) AS wape,
    100 * avg(miss / greatest(abs(quantity), 2.220446049250313e-16)) AS mape
FROM misses
GROUP BY category, weight
