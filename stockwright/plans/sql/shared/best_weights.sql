-- The smallest weight that ties for the lowest WAPE on a table "scored_pairs".
SELECT category, min(weight) AS weight, arg_min(wape, weight) AS wape
FROM (SELECT * FROM ($weight_scores) QUALIFY wape <= min(wape) OVER (PARTITION BY category) + 1e-9)
GROUP BY category
