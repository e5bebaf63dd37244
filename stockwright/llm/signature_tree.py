"""Signature trees over a bounded number of sets, and a Jaccard similarity join of two trees."""

from typing import NamedTuple

import numpy as np

FAN_OUT = 4
_WORDS_PER_BATCH = 1 << 17


class Level(NamedTuple):
    """One tree level. Each node holds the OR of its sets' bitmaps and their min and max size."""

    bitmaps: np.ndarray
    min_size: np.ndarray
    max_size: np.ndarray


def build_token_bitmaps(
    tokens: np.ndarray, set_ids: np.ndarray, n_sets: int
) -> np.ndarray:
    """Build one bitmap per set, with one bit for each token that appears in multiple sets.

    Bits never collide, so the popcount of the AND of two bitmaps is the exact intersection size.
    """
    _, token_index, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    shared_mask = is_shared[token_index]
    bits = (np.cumsum(is_shared) - 1)[token_index[shared_mask]]
    bitmaps = np.zeros((n_sets, is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps, (set_ids[shared_mask], bits // 64), 1 << (bits % 64).astype(np.uint64)
    )
    return bitmaps


def build_tree(bitmaps: np.ndarray, sizes: np.ndarray) -> list[Level]:
    """Build the levels from the leaves to the root. Similar input sets should be adjacent."""
    levels = [Level(bitmaps, sizes, sizes)]
    while len(levels[-1].bitmaps) > 1:
        children = levels[-1]
        offsets = np.arange(0, len(children.bitmaps), FAN_OUT)
        levels.append(
            Level(
                np.bitwise_or.reduceat(children.bitmaps, offsets),
                np.minimum.reduceat(children.min_size, offsets),
                np.maximum.reduceat(children.max_size, offsets),
            )
        )
    return levels


def join_trees(
    left: list[Level], right: list[Level], threshold_pct: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (left, right) set pairs whose Jaccard similarity is at least ``threshold_pct``.

    Both trees are traversed together, pruning node pairs whose overlap upper bound cannot meet the
    threshold. The bound is exact at the leaves. A self-join returns each pair of distinct sets
    once.
    """
    left_ids = right_ids = np.zeros(1, np.int64)
    left_offsets, right_offsets = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    for height in reversed(range(max(len(left), len(right)))):
        left_level, right_level = (
            tree[min(height, len(tree) - 1)] for tree in (left, right)
        )
        left_ids = np.add.outer(left_ids * FAN_OUT, left_offsets).ravel()
        right_ids = np.add.outer(right_ids * FAN_OUT, right_offsets).ravel()
        is_valid = (left_ids < len(left_level.bitmaps)) & (
            right_ids < len(right_level.bitmaps)
        )
        if left is right:
            is_valid &= (left_ids <= right_ids) if height else (left_ids < right_ids)
        left_ids, right_ids = _prune_node_pairs(
            left_level,
            right_level,
            left_ids[is_valid],
            right_ids[is_valid],
            threshold_pct,
        )
    return left_ids, right_ids


def _prune_node_pairs(
    left: Level,
    right: Level,
    left_ids: np.ndarray,
    right_ids: np.ndarray,
    threshold_pct: float,
):
    """Return the node pairs that pass both the size filter and the bitmap filter."""

    def meets_threshold(overlap: np.ndarray) -> np.ndarray:
        sizes = np.maximum(
            [left.min_size[left_ids], right.min_size[right_ids]], overlap
        )
        return 100 * overlap >= threshold_pct * (sizes.sum(axis=0) - overlap)

    overlap = np.minimum(left.max_size[left_ids], right.max_size[right_ids])
    candidates = np.flatnonzero(meets_threshold(overlap))
    batch_size = max(_WORDS_PER_BATCH // left.bitmaps.shape[1], 1)
    for start in range(0, len(candidates), batch_size):
        pairs = candidates[start : start + batch_size]
        popcounts = np.bitwise_count(
            left.bitmaps[left_ids[pairs]] & right.bitmaps[right_ids[pairs]]
        )
        overlap[pairs] = np.minimum(
            overlap[pairs], popcounts.sum(axis=1, dtype=np.int64)
        )
    keep_mask = meets_threshold(overlap)
    return left_ids[keep_mask], right_ids[keep_mask]
