-- The leaf value that each row of "model_rows" reaches in each tree.
WITH RECURSIVE vectors AS ($feature_vectors),
nodes AS ($tree_nodes),
walk AS (
    SELECT row_id, unnest((SELECT list(tree_id) FROM boosted_trees)) AS tree_id, 0 AS node
    FROM vectors
    UNION ALL
    SELECT row_id, tree_id, if(x[feature_index + 1] <= threshold, left_child, right_child)
    FROM walk JOIN nodes USING (tree_id, node) JOIN vectors USING (row_id)
    WHERE leaf_value IS NULL
)
SELECT category, order_date, quantity, tree_id, leaf_value
FROM walk JOIN nodes USING (tree_id, node) JOIN vectors USING (row_id)
WHERE leaf_value IS NOT NULL
