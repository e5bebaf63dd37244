WITH scored_pairs AS ($forecast_pairs),
alone AS (
    SELECT category, count(*) AS pairs,
        100 * sum(abs(quantity - tree_pred)) / nullif(sum(quantity), 0) AS tree_wape,
        100 * sum(abs(quantity - seasonal_pred)) / nullif(sum(quantity), 0) AS seasonal_wape
    FROM scored_pairs
    GROUP BY category
)
SELECT category, coalesce(alone.pairs, 0) AS pairs, weight AS best_weight, wape AS best_wape,
    tree_wape, seasonal_wape,
    CASE WHEN category NOT IN (SELECT category FROM tree_forecasts) THEN 'not_found'
        WHEN alone.pairs IS NULL THEN 'no_overlap'
        ELSE 'ok' END AS status
FROM (SELECT category FROM tree_forecasts UNION SELECT category FROM seasonal_forecasts)
LEFT JOIN alone USING (category)
LEFT JOIN ($best_weights) USING (category)
