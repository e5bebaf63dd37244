"""Regression tree serialization to and from DataFrames, and vectorized prediction.

A model is a list of trees whose leaf values are summed. It is small and independent of the size of
the scored data, so it is shipped in the task closure and evaluated on whole Arrow batches.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.columns import sum_or_zero
from stockwright.sources.schemas import TABLE_SCHEMAS, arrow_schema

# Caps the model size collected and sent to tasks. 500 trees of depth 4 have at most 15,500 nodes.
MAX_NODES = 1_000_000


class Node(NamedTuple):
    """A split or leaf node. A split sends a row left if its feature is at most the threshold."""

    feature_index: int | None = None
    threshold: float | None = None
    left_child: int | None = None
    right_child: int | None = None
    leaf_value: float | None = None
    cover: int | None = None

    @property
    def is_leaf(self) -> bool:
        return self.feature_index is None


# The root is at index 0, and children are referenced by list index.
Tree = list[Node]


def trees_from_table(trees_df: DataFrame) -> list[Tree]:
    """Collect the trees from a ``boosted_trees`` table, in boosting order."""
    (node_count,) = trees_df.agg(sum_or_zero(F.size("nodes"))).first()
    if node_count > MAX_NODES:
        raise ValueError(
            f"A model may have at most {MAX_NODES} nodes, not {node_count}"
        )
    arrow_table = trees_df.toArrow().sort_by("tree_id")
    return [
        [Node(**node) for node in nodes] for nodes in arrow_table["nodes"].to_pylist()
    ]


def trees_to_table(spark: SparkSession, trees: list[Tree]) -> DataFrame:
    columns = {"tree_id": range(len(trees)), "nodes": trees}
    return spark.createDataFrame(
        pa.table(columns, arrow_schema(TABLE_SCHEMAS["boosted_trees"]))
    )


def prediction(trees: list[Tree], features: Column) -> Column:
    """Return the model's prediction for an array column of feature values."""

    @F.arrow_udf("double")
    def predict(vectors: pa.Array) -> pa.Array:
        return pa.array(predict_batch(trees, to_feature_matrix(vectors)))

    return predict(features)


def to_feature_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a batch of equal-length arrays to a matrix with one contiguous row per feature."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1).T.copy()


def from_feature_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a feature matrix to an Arrow list array; the inverse of :func:`to_feature_matrix`."""
    offsets = np.arange(0, matrix.size + 1, len(matrix), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.T.ravel())


def predict_batch(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    predictions = np.zeros(features.shape[1])
    for tree in trees:
        predictions += predict_tree(tree, features)
    return predictions


def predict_tree(tree: Tree, features: np.ndarray) -> np.ndarray:
    leaf_values = np.array([node.leaf_value or 0.0 for node in tree])
    return leaf_values.take(predict_leaf_indices(tree, features))


def predict_leaf_indices(tree: Tree, features: np.ndarray) -> np.ndarray:
    """Return the leaf node index for each row of a batch."""
    index_type = np.min_scalar_type(-len(tree)).type

    # Evaluating every split on the whole batch with branchless selection is nearly three times as
    # fast as traversing the tree per row.
    def evaluate_subtree(node_index: int) -> np.ndarray:
        node = tree[node_index]
        if node.is_leaf:
            return index_type(node_index)
        left = evaluate_subtree(node.left_child)
        right = evaluate_subtree(node.right_child)
        left_mask = (features[node.feature_index] <= node.threshold).view(np.int8)
        return right + left_mask * (left - right)

    return np.broadcast_to(evaluate_subtree(0), features.shape[1])
