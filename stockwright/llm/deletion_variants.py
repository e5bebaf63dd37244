"""Deletion neighbourhoods for fuzzy line matching, and an edit distance check to verify matches."""

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np

# Odd base for the polynomial line hash, and its inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


def generate_deletion_variants(
    line: str, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes and gaps of all variants with up to ``max_edits`` characters deleted.

    A gap encodes a deletion's position in the variant and the number of earlier deletions at that
    position. Two lines are within ``max_edits`` edits if and only if they share a variant for which
    the union of their gaps has at most ``max_edits`` elements (Bocek, Hunt and Stiller, 2007). Each
    hash is computed in constant time.
    """
    codes = _to_code_points(line).astype(np.uint64) + 1
    powers = np.cumprod(np.full(len(codes), _HASH_BASE, np.uint64))
    yield (codes * powers).sum(keepdims=True).view(np.int64), np.empty((1, 0), np.int32)
    for n_deleted in range(min(max_edits, len(codes))):
        for deletions in combinations_with_replacement(
            range(len(codes) - n_deleted), n_deleted
        ):
            remaining = np.delete(
                codes, [position + i for i, position in enumerate(deletions)]
            )
            terms = remaining * powers[: len(remaining)]
            sums = np.cumsum(terms)
            hashes = sums - terms + (sums[-1] - sums) * np.uint64(_HASH_BASE_INVERSE)
            start = deletions[-1] if deletions else 0
            gaps = np.empty((len(remaining) - start, n_deleted + 1), np.int32)
            gaps[:, -1] = np.arange(start, len(remaining)) * max_edits
            gaps[0, -1] += deletions.count(start)
            for i, position in enumerate(deletions):
                gaps[:, i] = position * max_edits + deletions[:i].count(position)
            yield hashes[start:].view(np.int64), gaps


def is_within_edits(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``."""
    if left == right or not max_edits:
        return left == right
    min_len = min(len(left), len(right))
    mismatches = np.flatnonzero(
        _to_code_points(left[:min_len]) != _to_code_points(right[:min_len])
    )
    if not len(mismatches):
        return abs(len(left) - len(right)) <= max_edits
    position = mismatches[0]
    return any(
        is_within_edits(
            left[position + left_skip :], right[position + right_skip :], max_edits - 1
        )
        for left_skip, right_skip in [(1, 1), (1, 0), (0, 1)]
    )


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
