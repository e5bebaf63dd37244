"""Compute exact Shapley values of tree predictions as a column.

Uses the path-dependent TreeSHAP formulation of Lundberg, Erion and Lee (2018): a row follows its
own branch at a split on a known feature, and is weighted by child cover at any other split. A
leaf's contribution then depends only on the row's outcomes at its ancestor splits. These
contributions are precomputed once per model, so each row needs only a few lookups per tree.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwright.models.trees import Tree, to_feature_matrix, from_feature_matrix

# Adjacent leaves share a lookup table as long as it depends on at most this many splits.
SPLITS_PER_TABLE = 8

# Limits the lookup tables serialized with each task to 128 MB.
MAX_TABLE_VALUES = 2**24

# Gauss-Legendre points and weights on [-1, 1], by count. A path needs one point per two features.
_GAUSS_RULES = {count: np.polynomial.legendre.leggauss(count) for count in range(1, 11)}

Split = tuple[int, float]


class _PathStep(NamedTuple):
    split: Split
    goes_left: bool
    cover_share: float


class _Leaf(NamedTuple):
    value: float
    path: tuple[_PathStep, ...]


class _AttributionTable(NamedTuple):
    """Attributions by feature and outcome bitmask; bit ``n`` is set if split ``n`` goes left."""

    splits: list[Split]
    attributions: dict[int, np.ndarray]


def base_value(trees: list[Tree]) -> float:
    """Return the expected prediction. Adding a row's attributions to it gives its prediction."""
    leaves = (leaf for tree in trees for leaf in _iter_leaves(tree))
    return float(
        sum(leaf.value * np.prod([s.cover_share for s in leaf.path]) for leaf in leaves)
    )


def shapley_values(trees: list[Tree], features: Column) -> Column:
    """Return an array column with the Shapley value of each element of ``features``."""
    groups = [group for tree in trees for group in _group_leaves(tree)]
    split_counts = [len(_get_ancestor_splits(group)) for group in groups]
    # Tables too large to serialize with the task are rebuilt for each batch, one at a time.
    can_precompute = sum(count * 2**count for count in split_counts) <= MAX_TABLE_VALUES
    tables, deferred_groups = (
        (list(map(_build_attribution_table, groups)), [])
        if can_precompute
        else ([], groups)
    )

    @F.arrow_udf("array<double>")
    def compute_attributions(vectors: pa.Array) -> pa.Array:
        feature_matrix = to_feature_matrix(vectors)
        totals = np.zeros_like(feature_matrix)
        for table in tables or map(_build_attribution_table, deferred_groups):
            outcomes = _encode_split_outcomes(table.splits, feature_matrix)
            for feature, attributions in table.attributions.items():
                totals[feature] += attributions.take(outcomes)
        return from_feature_matrix(totals)

    return compute_attributions(features)


def _iter_leaves(
    tree: Tree, position: int = 0, path: tuple[_PathStep, ...] = ()
) -> Iterator[_Leaf]:
    node = tree[position]
    if node.is_leaf:
        yield _Leaf(node.leaf_value, path)
        return
    for child, goes_left in [(node.left_child, True), (node.right_child, False)]:
        cover_share = tree[child].cover / node.cover
        step = _PathStep((node.feature_index, node.threshold), goes_left, cover_share)
        yield from _iter_leaves(tree, child, (*path, step))


def _get_ancestor_splits(leaves: list[_Leaf]) -> list[Split]:
    return sorted({step.split for leaf in leaves for step in leaf.path})


def _group_leaves(tree: Tree) -> list[list[_Leaf]]:
    groups = []
    for leaf in _iter_leaves(tree):
        if (
            groups
            and len(_get_ancestor_splits([*groups[-1], leaf])) <= SPLITS_PER_TABLE
        ):
            groups[-1].append(leaf)
        elif leaf.path:
            groups.append([leaf])
    return groups


def _encode_split_outcomes(
    splits: list[Split], feature_matrix: np.ndarray
) -> np.ndarray:
    outcomes = np.zeros(
        feature_matrix.shape[1], np.min_scalar_type(2 ** len(splits) - 1)
    )
    for feature, threshold in reversed(splits):
        outcomes += outcomes + (feature_matrix[feature] <= threshold).view(np.uint8)
    return outcomes.astype(np.intp)


def _build_attribution_table(leaves: list[_Leaf]) -> _AttributionTable:
    splits = _get_ancestor_splits(leaves)
    outcomes = np.arange(2 ** len(splits))
    goes_left = {split: (outcomes >> bit) & 1 for bit, split in enumerate(splits)}
    attributions = {}
    for leaf in leaves:
        # Per feature, the fraction of a row that follows this path when it is known or unknown.
        known, unknown = {}, {}
        for step in leaf.path:
            feature = step.split[0]
            known[feature] = known.get(feature, True) & (
                goes_left[step.split] == step.goes_left
            )
            unknown[feature] = unknown.get(feature, 1.0) * step.cover_share
        weights = _product_game_shapley_values(
            np.array([*known.values()]), np.array([*unknown.values()])[:, None]
        )
        for feature, weight in zip(known, weights):
            attributions[feature] = attributions.get(feature, 0.0) + leaf.value * weight
    return _AttributionTable(splits, attributions)


def _product_game_shapley_values(known: np.ndarray, unknown: np.ndarray) -> np.ndarray:
    """Compute Shapley values when a coalition's value is the product of one factor per player.

    A Shapley value is the expected marginal contribution when each other player is present with
    probability ``p``, integrated over ``p`` (Owen, 1972). Quadrature is exact for this polynomial.
    """
    points, weights = _GAUSS_RULES[(len(known) + 1) // 2]
    factors = unknown + (points[:, None, None] + 1) / 2 * (known - unknown)
    leave_one_out_products = factors.prod(axis=1, keepdims=True) / factors
    return (known - unknown) * (
        weights[:, None, None] / 2 * leave_one_out_products
    ).sum(axis=0)
