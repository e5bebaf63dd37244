-- One row per node of the saved trees.
SELECT tree_id, (generate_subscripts(nodes, 1) - 1)::INT AS node, unnest(nodes, recursive := true)
FROM boosted_trees
